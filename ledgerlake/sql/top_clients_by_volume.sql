WITH l AS (SELECT DISTINCT * FROM ledger_txn),
     a AS (SELECT DISTINCT id, owner FROM account),
     u AS (SELECT DISTINCT id, name, email FROM bank_user),
     s AS (
       SELECT u.id AS user_id, u.name, u.email, count(*) AS txn_count,
              sum(l.amount) AS total_amount, sum(CAST(l.amount * 100 AS HUGEINT)) AS c
       FROM l JOIN a ON a.id = l.account_id JOIN u ON u.id = a.owner
       GROUP BY u.id, u.name, u.email),
     r AS (SELECT *, rank() OVER (ORDER BY total_amount DESC) AS volume_rank FROM s)
SELECT user_id, name, email, txn_count, CAST(total_amount AS DECIMAL(25,2)) AS total_amount,
       CAST(CAST((2 * c + txn_count) // (2 * txn_count) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(19,2)) AS avg_amount,
       CAST(volume_rank AS INTEGER) AS volume_rank
FROM r ORDER BY total_amount DESC, user_id LIMIT 10
