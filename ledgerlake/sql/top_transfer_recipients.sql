WITH l AS (SELECT DISTINCT * FROM ledger_txn),
     t AS (SELECT DISTINCT id, transaction_id, user_destination_id FROM transfer),
     u AS (SELECT DISTINCT id, name FROM bank_user)
SELECT u.id AS user_id, u.name, count(*) AS received_count, CAST(sum(l.amount) AS DECIMAL(25,2)) AS total_received
FROM t JOIN l ON l.id = t.transaction_id AND l.type_id = 3 JOIN u ON u.id = t.user_destination_id
GROUP BY 1, 2 ORDER BY total_received DESC, user_id LIMIT 10
