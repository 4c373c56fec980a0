WITH l AS (SELECT DISTINCT * FROM ledger_txn),
     a AS (SELECT DISTINCT id, owner FROM account),
     u AS (SELECT DISTINCT id FROM bank_user)
SELECT u.id AS user_id, CAST(year(l.transaction_date) AS INTEGER) AS year, CAST(month(l.transaction_date) AS INTEGER) AS month,
       CASE l.type_id WHEN 1 THEN 'Withdrawal' WHEN 2 THEN 'Deposit' WHEN 3 THEN 'Transfer' END AS transaction_type,
       count(*) AS txn_count, CAST(sum(l.amount) AS DECIMAL(25,2)) AS total_volume
FROM l JOIN a ON a.id = l.account_id JOIN u ON u.id = a.owner
WHERE l.type_id IN (1, 2, 3) GROUP BY ALL
