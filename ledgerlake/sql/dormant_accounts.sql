WITH l AS (SELECT DISTINCT * FROM ledger_txn),
     a AS (SELECT DISTINCT id, owner, status, balance FROM account),
     last AS (SELECT account_id, max(transaction_date) AS t FROM l GROUP BY 1)
SELECT a.id AS account_id, a.owner, a.status, a.balance, last.t AS last_transaction_date,
       CAST(date_diff('day', CAST(last.t AS DATE), (SELECT CAST(max(transaction_date) AS DATE) + 1 FROM l)) AS INTEGER) AS idle_days
FROM a LEFT JOIN last ON last.account_id = a.id
WHERE last.t IS NULL OR last.t < CAST((SELECT CAST(max(transaction_date) AS DATE) + 1 FROM l) - 180 AS TIMESTAMP)
