WITH l AS (SELECT DISTINCT * FROM ledger_txn),
     a AS (SELECT DISTINCT id, owner FROM account),
     u AS (SELECT DISTINCT id, name FROM bank_user),
     w AS (
       SELECT u.id AS user_id, u.name, l.id AS transaction_id, l.amount, l.transaction_date,
              CAST(l.amount * 100 AS HUGEINT) AS x
       FROM l JOIN a ON a.id = l.account_id JOIN u ON u.id = a.owner WHERE l.type_id = 1),
     s AS (SELECT user_id, count(*) AS n, sum(x) AS sx, sum(x * x) AS qx FROM w GROUP BY user_id),
     z AS (
       SELECT w.*, s.n, s.sx, s.n * w.x - s.sx AS d, s.n * s.qx - s.sx * s.sx AS v FROM w JOIN s USING (user_id)),
     t AS (
       SELECT *, CASE WHEN v = 0 THEN 'UNDETERMINED'
                      WHEN d > 0 AND d * d > 9 * v THEN 'CRITICAL'
                      WHEN d > 0 AND d * d > 4 * v THEN 'ABNORMAL' END AS alert FROM z)
SELECT user_id, name, transaction_id, amount, transaction_date,
       CAST(CAST((2 * sx + n) // (2 * n) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(19,2)) AS mean_amount,
       sqrt(CAST(v AS DOUBLE)) / n / 100 AS stddev_amount,
       CASE WHEN v <> 0 THEN CAST(d AS DOUBLE) / sqrt(CAST(v AS DOUBLE)) END AS z_score,
       alert
FROM t WHERE alert IS NOT NULL
ORDER BY z_score DESC NULLS LAST, user_id, transaction_date, transaction_id
