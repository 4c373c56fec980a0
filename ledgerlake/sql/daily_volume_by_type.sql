WITH l AS (SELECT DISTINCT * FROM ledger_txn)
SELECT CAST(transaction_date AS DATE) AS day, type_id, count(*) AS txn_count,
       CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount, min(amount) AS min_amount, max(amount) AS max_amount,
       count(DISTINCT account_id) AS active_accounts
FROM l GROUP BY 1, 2
