SELECT 'country' AS table_name, 'primary_key' AS rule, 'id' AS column_name, r.id AS row_id, r.copies, d.variants = 1 AS identical
  FROM (SELECT id, count(*) AS copies FROM country WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2) r
  JOIN (SELECT id, count(*) AS variants FROM (SELECT DISTINCT * FROM country) GROUP BY 1) d USING (id)
UNION ALL
SELECT 'bank' AS table_name, 'primary_key' AS rule, 'id' AS column_name, r.id AS row_id, r.copies, d.variants = 1 AS identical
  FROM (SELECT id, count(*) AS copies FROM bank WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2) r
  JOIN (SELECT id, count(*) AS variants FROM (SELECT DISTINCT * FROM bank) GROUP BY 1) d USING (id)
UNION ALL
SELECT 'stock_market' AS table_name, 'primary_key' AS rule, 'id' AS column_name, r.id AS row_id, r.copies, d.variants = 1 AS identical
  FROM (SELECT id, count(*) AS copies FROM stock_market WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2) r
  JOIN (SELECT id, count(*) AS variants FROM (SELECT DISTINCT * FROM stock_market) GROUP BY 1) d USING (id)
UNION ALL
SELECT 'bank_user' AS table_name, 'primary_key' AS rule, 'id' AS column_name, r.id AS row_id, r.copies, d.variants = 1 AS identical
  FROM (SELECT id, count(*) AS copies FROM bank_user WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2) r
  JOIN (SELECT id, count(*) AS variants FROM (SELECT DISTINCT * FROM bank_user) GROUP BY 1) d USING (id)
UNION ALL
SELECT 'account' AS table_name, 'primary_key' AS rule, 'id' AS column_name, r.id AS row_id, r.copies, d.variants = 1 AS identical
  FROM (SELECT id, count(*) AS copies FROM account WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2) r
  JOIN (SELECT id, count(*) AS variants FROM (SELECT DISTINCT * FROM account) GROUP BY 1) d USING (id)
UNION ALL
SELECT 'bank_card' AS table_name, 'primary_key' AS rule, 'id' AS column_name, r.id AS row_id, r.copies, d.variants = 1 AS identical
  FROM (SELECT id, count(*) AS copies FROM bank_card WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2) r
  JOIN (SELECT id, count(*) AS variants FROM (SELECT DISTINCT * FROM bank_card) GROUP BY 1) d USING (id)
UNION ALL
SELECT 'portfolio' AS table_name, 'primary_key' AS rule, 'id' AS column_name, r.id AS row_id, r.copies, d.variants = 1 AS identical
  FROM (SELECT id, count(*) AS copies FROM portfolio WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2) r
  JOIN (SELECT id, count(*) AS variants FROM (SELECT DISTINCT * FROM portfolio) GROUP BY 1) d USING (id)
UNION ALL
SELECT 'ledger_txn' AS table_name, 'primary_key' AS rule, 'id' AS column_name, r.id AS row_id, r.copies, d.variants = 1 AS identical
  FROM (SELECT id, count(*) AS copies FROM ledger_txn WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2) r
  JOIN (SELECT id, count(*) AS variants FROM (SELECT DISTINCT * FROM ledger_txn) GROUP BY 1) d USING (id)
UNION ALL
SELECT 'withdrawal' AS table_name, 'primary_key' AS rule, 'id' AS column_name, r.id AS row_id, r.copies, d.variants = 1 AS identical
  FROM (SELECT id, count(*) AS copies FROM withdrawal WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2) r
  JOIN (SELECT id, count(*) AS variants FROM (SELECT DISTINCT * FROM withdrawal) GROUP BY 1) d USING (id)
UNION ALL
SELECT 'transfer' AS table_name, 'primary_key' AS rule, 'id' AS column_name, r.id AS row_id, r.copies, d.variants = 1 AS identical
  FROM (SELECT id, count(*) AS copies FROM transfer WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2) r
  JOIN (SELECT id, count(*) AS variants FROM (SELECT DISTINCT * FROM transfer) GROUP BY 1) d USING (id)
UNION ALL
SELECT 'audit_log' AS table_name, 'primary_key' AS rule, 'id' AS column_name, r.id AS row_id, r.copies, d.variants = 1 AS identical
  FROM (SELECT id, count(*) AS copies FROM audit_log WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2) r
  JOIN (SELECT id, count(*) AS variants FROM (SELECT DISTINCT * FROM audit_log) GROUP BY 1) d USING (id)
UNION ALL
SELECT 'transfer_request' AS table_name, 'primary_key' AS rule, 'request_id' AS column_name, r.request_id AS row_id, r.copies, d.variants = 1 AS identical
  FROM (SELECT request_id, count(*) AS copies FROM transfer_request WHERE request_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2) r
  JOIN (SELECT request_id, count(*) AS variants FROM (SELECT DISTINCT * FROM transfer_request) GROUP BY 1) d USING (request_id)
