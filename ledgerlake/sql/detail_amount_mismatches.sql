WITH l AS (SELECT DISTINCT id, amount, transaction_date FROM ledger_txn),
     d AS (
       SELECT 'withdrawal' AS detail_kind, id AS detail_id, transaction_id, amount, transaction_date FROM (SELECT DISTINCT * FROM withdrawal)
       UNION ALL
       SELECT 'transfer', id, transaction_id, amount, transaction_date FROM (SELECT DISTINCT * FROM transfer))
SELECT d.detail_kind, d.detail_id, d.transaction_id, l.amount AS ledger_amount, d.amount AS detail_amount,
       l.transaction_date AS ledger_date, d.transaction_date AS detail_date
FROM d JOIN l ON l.id = d.transaction_id
WHERE d.amount <> l.amount OR d.transaction_date <> l.transaction_date
