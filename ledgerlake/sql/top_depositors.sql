WITH l AS (SELECT DISTINCT * FROM ledger_txn),
     a AS (SELECT DISTINCT id, owner FROM account),
     u AS (SELECT DISTINCT id, name, email FROM bank_user)
SELECT u.id AS user_id, u.name, u.email, count(*) AS deposit_count,
       CAST(sum(l.amount) AS DECIMAL(25,2)) AS total_deposited, max(l.amount) AS largest_deposit
FROM l JOIN a ON a.id = l.account_id JOIN u ON u.id = a.owner
WHERE l.type_id = 2
GROUP BY u.id, u.name, u.email
ORDER BY total_deposited DESC, user_id LIMIT 10
