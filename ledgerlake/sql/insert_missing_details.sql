WITH l AS (SELECT DISTINCT * FROM ledger_txn),
     n AS (
       SELECT 'withdrawal' AS detail_kind, l.*, (SELECT coalesce(max(id), 0) FROM withdrawal) AS highest, 1.0 AS rate
       FROM l WHERE type_id = 1 AND id NOT IN (SELECT transaction_id FROM withdrawal)
       UNION ALL
       SELECT 'deposit', l.*, 0, NULL FROM l WHERE type_id = 2)
SELECT detail_kind, highest + row_number() OVER (PARTITION BY detail_kind ORDER BY id) AS id, id AS transaction_id, amount, rate, transaction_date
FROM n
