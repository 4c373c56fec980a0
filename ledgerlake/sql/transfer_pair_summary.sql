WITH l AS (SELECT DISTINCT * FROM ledger_txn),
     t AS (SELECT DISTINCT id, transaction_id, user_destination_id FROM transfer),
     a AS (SELECT DISTINCT id, owner FROM account)
SELECT a.owner AS sender_id, t.user_destination_id AS recipient_id, count(*) AS transfer_count,
       CAST(sum(l.amount) AS DECIMAL(25,2)) AS total_amount, min(l.transaction_date) AS first_date, max(l.transaction_date) AS last_date
FROM t JOIN l ON l.id = t.transaction_id AND l.type_id = 3 JOIN a ON a.id = l.account_id
GROUP BY 1, 2
