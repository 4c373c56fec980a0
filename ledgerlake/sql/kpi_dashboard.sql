WITH l AS (SELECT DISTINCT * FROM ledger_txn),
     k AS (
       SELECT count(*) AS n, sum(amount) AS total, sum(CAST(amount * 100 AS HUGEINT)) AS c,
              coalesce(sum(CASE WHEN type_id = 2 THEN amount END), 0) AS dep,
              coalesce(sum(CASE WHEN type_id = 1 THEN amount END), 0) AS wd,
              coalesce(sum(CASE WHEN type_id = 3 THEN amount END), 0) AS tr,
              count(*) FILTER (WHERE amount > 5000) AS high
       FROM l)
SELECT 'user_count' AS indicator, CAST((SELECT count(DISTINCT id) FROM bank_user) AS VARCHAR) AS value
UNION ALL SELECT 'account_count', CAST((SELECT count(DISTINCT id) FROM account) AS VARCHAR)
UNION ALL SELECT 'transaction_count', CAST(n AS VARCHAR) FROM k
UNION ALL SELECT 'total_volume', CAST(CAST(total AS DECIMAL(38,2)) AS VARCHAR) FROM k
UNION ALL SELECT 'average_amount', CASE WHEN n > 0 THEN CAST(CAST(CAST((2 * c + n) // (2 * n) AS DECIMAL(36,0)) * 0.01 AS DECIMAL(38,2)) AS VARCHAR) END FROM k
UNION ALL SELECT 'total_deposits', CAST(CAST(dep AS DECIMAL(38,2)) AS VARCHAR) FROM k
UNION ALL SELECT 'total_withdrawals', CAST(CAST(wd AS DECIMAL(38,2)) AS VARCHAR) FROM k
UNION ALL SELECT 'total_transfers', CAST(CAST(tr AS DECIMAL(38,2)) AS VARCHAR) FROM k
UNION ALL SELECT 'high_amount_count', CAST(high AS VARCHAR) FROM k
