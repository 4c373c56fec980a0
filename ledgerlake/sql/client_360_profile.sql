WITH l AS (SELECT DISTINCT * FROM ledger_txn),
     u AS (SELECT DISTINCT id, name, email FROM bank_user),
     a AS (SELECT DISTINCT id, owner, balance, stock_value FROM account),
     cards AS (SELECT account_id, count(*) AS n FROM (SELECT DISTINCT * FROM bank_card) GROUP BY 1),
     pos AS (SELECT account_id, count(*) AS n FROM (SELECT DISTINCT * FROM portfolio) GROUP BY 1),
     act AS (SELECT account_id, count(*) AS n, sum(amount) AS s, min(transaction_date) AS f, max(transaction_date) AS t FROM l GROUP BY 1),
     per AS (
       SELECT a.owner, count(DISTINCT a.id) AS accounts, sum(a.balance) AS total_balance, sum(a.stock_value) AS total_stock_value,
              sum(cards.n) AS cards, sum(pos.n) AS positions, sum(act.n) AS txn_count, sum(act.s) AS total_amount,
              min(act.f) AS first_txn, max(act.t) AS last_txn
       FROM a LEFT JOIN cards ON cards.account_id = a.id LEFT JOIN pos ON pos.account_id = a.id
              LEFT JOIN act ON act.account_id = a.id
       GROUP BY a.owner)
SELECT u.id AS user_id, u.name, u.email, coalesce(per.accounts, 0) AS accounts,
       CAST(per.total_balance AS DECIMAL(25,2)) AS total_balance, CAST(per.total_stock_value AS DECIMAL(25,2)) AS total_stock_value,
       CAST(coalesce(per.cards, 0) AS BIGINT) AS cards, CAST(coalesce(per.positions, 0) AS BIGINT) AS positions,
       CAST(coalesce(per.txn_count, 0) AS BIGINT) AS txn_count, CAST(per.total_amount AS DECIMAL(25,2)) AS total_amount,
       per.first_txn, per.last_txn
FROM u LEFT JOIN per ON per.owner = u.id
