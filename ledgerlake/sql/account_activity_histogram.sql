WITH l AS (SELECT DISTINCT * FROM ledger_txn),
     a AS (SELECT DISTINCT id FROM account),
     c AS (SELECT a.id, count(l.id) AS txn_count FROM a LEFT JOIN l ON l.account_id = a.id GROUP BY a.id),
     h AS (SELECT txn_count, count(*) AS accounts FROM c GROUP BY txn_count)
SELECT txn_count, accounts,
       1 + coalesce(sum(accounts) OVER (ORDER BY txn_count DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS activity_rank
FROM h
