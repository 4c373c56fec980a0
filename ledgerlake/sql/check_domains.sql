SELECT DISTINCT 'bank_user' AS table_name, 'domain' AS rule, 'sex' AS column_name, id AS row_id
FROM bank_user WHERE sex IS NOT NULL AND lower(strip_accents(sex)) NOT IN ('m', 'f', 'o')
