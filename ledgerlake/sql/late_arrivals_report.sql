WITH l AS (SELECT DISTINCT * FROM ledger_txn),
     h AS (SELECT *, max(transaction_date) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water FROM l)
SELECT id, account_id, transaction_date, high_water,
       CAST(date_diff('second', transaction_date, high_water) AS BIGINT) AS lateness_seconds
FROM h WHERE high_water - transaction_date > INTERVAL 1 DAY
