WITH l AS (SELECT DISTINCT * FROM ledger_txn),
     a AS (SELECT DISTINCT id, owner FROM account),
     u AS (SELECT DISTINCT id FROM bank_user)
SELECT u.id AS user_id, count(*) AS txn_count, CAST(sum(l.amount) AS DECIMAL(25,2)) AS total_amount,
       max(l.transaction_date) AS last_transaction_date
FROM l JOIN a ON a.id = l.account_id JOIN u ON u.id = a.owner GROUP BY 1
