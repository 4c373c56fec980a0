WITH a AS (SELECT DISTINCT id, status FROM account)
SELECT status, lower(trim(status)) AS normal_status, count(DISTINCT id) AS accounts,
       lower(trim(status)) IN ('active', 'blocked', 'closed') AS known
FROM a GROUP BY status
