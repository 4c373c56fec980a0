WITH l AS (SELECT DISTINCT * FROM ledger_txn)
SELECT strftime(transaction_date, '%Y-%m') AS month, count(*) AS txn_count,
       CAST(sum(amount) AS DECIMAL(25,2)) AS total_volume,
       CAST(coalesce(sum(CASE WHEN type_id = 2 THEN amount END), 0) AS DECIMAL(25,2)) AS total_deposits,
       CAST(coalesce(sum(CASE WHEN type_id = 1 THEN amount END), 0) AS DECIMAL(25,2)) AS total_withdrawals,
       CAST(coalesce(sum(CASE WHEN type_id = 3 THEN amount END), 0) AS DECIMAL(25,2)) AS total_transfers,
       count(*) FILTER (WHERE amount > 5000) AS high_amount_count,
       count(DISTINCT account_id) AS active_accounts
FROM l GROUP BY 1 ORDER BY 1
