WITH l AS (SELECT DISTINCT * FROM ledger_txn),
     d AS (
       SELECT 'withdrawal' AS kind, transaction_id, amount, transaction_date, rate, NULL::VARCHAR AS reference, NULL::BIGINT AS dest
       FROM (SELECT DISTINCT * FROM withdrawal)
       UNION ALL
       SELECT 'transfer', transaction_id, amount, transaction_date, NULL::DECIMAL(10,4), reference, user_destination_id
       FROM (SELECT DISTINCT * FROM transfer)),
     g AS (
       SELECT transaction_id, count(*) AS n, bool_or(kind = 'withdrawal') AS has_w, bool_or(kind = 'transfer') AS has_t,
              max(kind) AS kind, max(amount) AS amount, max(transaction_date) AS t, max(rate) AS rate,
              max(reference) AS reference, max(dest) AS dest
       FROM d GROUP BY 1)
SELECT l.id, l.type_id, l.amount,
       CASE WHEN g.n = 1 THEN g.kind END AS detail_kind,
       CASE WHEN g.n = 1 THEN g.rate END AS rate,
       CASE WHEN g.n = 1 THEN g.reference END AS reference,
       CASE WHEN g.n = 1 THEN g.dest END AS user_destination_id,
       CASE WHEN (g.has_w AND l.type_id <> 1) OR (g.has_t AND l.type_id <> 3) THEN 'WRONG_KIND'
            WHEN g.n >= 2 THEN 'MULTIPLE'
            WHEN g.n IS NULL AND l.type_id IN (1, 3) THEN 'MISSING'
            WHEN g.n = 1 AND g.amount <> l.amount THEN 'AMOUNT_MISMATCH'
            WHEN g.n = 1 AND g.t <> l.transaction_date THEN 'TIME_MISMATCH'
            ELSE 'OK' END AS status
FROM l LEFT JOIN g ON g.transaction_id = l.id
