SELECT DISTINCT * FROM (
SELECT 'bank_user' AS table_name, 'unique' AS rule, 'email' AS column_name, p.row_id
  FROM (SELECT DISTINCT id AS row_id, lower(strip_accents(email)) AS k FROM bank_user WHERE email IS NOT NULL AND id IS NOT NULL) p
  WHERE p.k IN (SELECT lower(strip_accents(email)) FROM (SELECT DISTINCT id, email FROM bank_user WHERE email IS NOT NULL AND id IS NOT NULL) GROUP BY 1 HAVING count(DISTINCT id) >= 2)
UNION ALL
SELECT 'account' AS table_name, 'unique' AS rule, 'iban' AS column_name, p.row_id
  FROM (SELECT DISTINCT id AS row_id, lower(strip_accents(iban)) AS k FROM account WHERE iban IS NOT NULL AND id IS NOT NULL) p
  WHERE p.k IN (SELECT lower(strip_accents(iban)) FROM (SELECT DISTINCT id, iban FROM account WHERE iban IS NOT NULL AND id IS NOT NULL) GROUP BY 1 HAVING count(DISTINCT id) >= 2)
UNION ALL
SELECT 'bank_card' AS table_name, 'unique' AS rule, 'number' AS column_name, p.row_id
  FROM (SELECT DISTINCT id AS row_id, lower(strip_accents(number)) AS k FROM bank_card WHERE number IS NOT NULL AND id IS NOT NULL) p
  WHERE p.k IN (SELECT lower(strip_accents(number)) FROM (SELECT DISTINCT id, number FROM bank_card WHERE number IS NOT NULL AND id IS NOT NULL) GROUP BY 1 HAVING count(DISTINCT id) >= 2)
UNION ALL
SELECT 'withdrawal' AS table_name, 'unique' AS rule, 'transaction_id' AS column_name, p.row_id
  FROM (SELECT DISTINCT id AS row_id, transaction_id AS k FROM withdrawal WHERE transaction_id IS NOT NULL AND id IS NOT NULL) p
  WHERE p.k IN (SELECT transaction_id FROM (SELECT DISTINCT id, transaction_id FROM withdrawal WHERE transaction_id IS NOT NULL AND id IS NOT NULL) GROUP BY 1 HAVING count(DISTINCT id) >= 2)
UNION ALL
SELECT 'transfer' AS table_name, 'unique' AS rule, 'transaction_id' AS column_name, p.row_id
  FROM (SELECT DISTINCT id AS row_id, transaction_id AS k FROM transfer WHERE transaction_id IS NOT NULL AND id IS NOT NULL) p
  WHERE p.k IN (SELECT transaction_id FROM (SELECT DISTINCT id, transaction_id FROM transfer WHERE transaction_id IS NOT NULL AND id IS NOT NULL) GROUP BY 1 HAVING count(DISTINCT id) >= 2)
UNION ALL
SELECT 'transfer' AS table_name, 'unique' AS rule, 'reference' AS column_name, p.row_id
  FROM (SELECT DISTINCT id AS row_id, lower(strip_accents(reference)) AS k FROM transfer WHERE reference IS NOT NULL AND id IS NOT NULL) p
  WHERE p.k IN (SELECT lower(strip_accents(reference)) FROM (SELECT DISTINCT id, reference FROM transfer WHERE reference IS NOT NULL AND id IS NOT NULL) GROUP BY 1 HAVING count(DISTINCT id) >= 2)
)
