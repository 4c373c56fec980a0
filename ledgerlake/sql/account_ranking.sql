WITH l AS (SELECT DISTINCT * FROM ledger_txn),
     u AS (SELECT DISTINCT id, name FROM bank_user),
     a AS (SELECT DISTINCT id, owner, iban, balance, stock_value FROM account),
     c AS (
       SELECT a.id AS account_id, u.name AS owner_name, a.iban, a.balance, a.stock_value,
              CAST(a.balance + a.stock_value AS DECIMAL(16,2)) AS total_wealth, count(l.id) AS txn_count
       FROM a JOIN u ON u.id = a.owner LEFT JOIN l ON l.account_id = a.id
       GROUP BY a.id, u.name, a.iban, a.balance, a.stock_value),
     r AS (SELECT *, rank() OVER (ORDER BY total_wealth DESC) AS wealth_rank,
                  rank() OVER (ORDER BY txn_count DESC) AS activity_rank FROM c)
SELECT account_id, owner_name, iban, balance, stock_value, total_wealth, txn_count,
       CAST(wealth_rank AS INTEGER) AS wealth_rank, CAST(activity_rank AS INTEGER) AS activity_rank
FROM r ORDER BY total_wealth DESC, account_id LIMIT 10
