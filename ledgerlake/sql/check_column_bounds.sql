SELECT DISTINCT * FROM (
  SELECT 'country' AS table_name, 'too_long' AS rule, 'name' AS column_name, id AS row_id, CAST(length(name) AS INTEGER) AS length FROM country WHERE length(name) > 100
  UNION ALL SELECT 'country' AS table_name, 'too_long' AS rule, 'currency' AS column_name, id AS row_id, CAST(length(currency) AS INTEGER) AS length FROM country WHERE length(currency) > 10
  UNION ALL SELECT 'bank' AS table_name, 'too_long' AS rule, 'name' AS column_name, id AS row_id, CAST(length(name) AS INTEGER) AS length FROM bank WHERE length(name) > 100
  UNION ALL SELECT 'bank' AS table_name, 'too_long' AS rule, 'currency' AS column_name, id AS row_id, CAST(length(currency) AS INTEGER) AS length FROM bank WHERE length(currency) > 10
  UNION ALL SELECT 'bank_user' AS table_name, 'too_long' AS rule, 'name' AS column_name, id AS row_id, CAST(length(name) AS INTEGER) AS length FROM bank_user WHERE length(name) > 150
  UNION ALL SELECT 'bank_user' AS table_name, 'too_long' AS rule, 'sex' AS column_name, id AS row_id, CAST(length(sex) AS INTEGER) AS length FROM bank_user WHERE length(sex) > 1
  UNION ALL SELECT 'bank_user' AS table_name, 'too_long' AS rule, 'email' AS column_name, id AS row_id, CAST(length(email) AS INTEGER) AS length FROM bank_user WHERE length(email) > 255
  UNION ALL SELECT 'bank_user' AS table_name, 'too_long' AS rule, 'phone_number' AS column_name, id AS row_id, CAST(length(phone_number) AS INTEGER) AS length FROM bank_user WHERE length(phone_number) > 20
  UNION ALL SELECT 'bank_user' AS table_name, 'too_long' AS rule, 'address' AS column_name, id AS row_id, CAST(length(address) AS INTEGER) AS length FROM bank_user WHERE length(address) > 255
  UNION ALL SELECT 'account' AS table_name, 'too_long' AS rule, 'status' AS column_name, id AS row_id, CAST(length(status) AS INTEGER) AS length FROM account WHERE length(status) > 20
  UNION ALL SELECT 'account' AS table_name, 'too_long' AS rule, 'iban' AS column_name, id AS row_id, CAST(length(iban) AS INTEGER) AS length FROM account WHERE length(iban) > 34
  UNION ALL SELECT 'bank_card' AS table_name, 'too_long' AS rule, 'number' AS column_name, id AS row_id, CAST(length(number) AS INTEGER) AS length FROM bank_card WHERE length(number) > 20
  UNION ALL SELECT 'bank_card' AS table_name, 'too_long' AS rule, 'type' AS column_name, id AS row_id, CAST(length(type) AS INTEGER) AS length FROM bank_card WHERE length(type) > 30
  UNION ALL SELECT 'stock_market' AS table_name, 'too_long' AS rule, 'stock_name' AS column_name, id AS row_id, CAST(length(stock_name) AS INTEGER) AS length FROM stock_market WHERE length(stock_name) > 100
  UNION ALL SELECT 'portfolio' AS table_name, 'too_long' AS rule, 'stock_name' AS column_name, id AS row_id, CAST(length(stock_name) AS INTEGER) AS length FROM portfolio WHERE length(stock_name) > 100
  UNION ALL SELECT 'transfer' AS table_name, 'too_long' AS rule, 'reference' AS column_name, id AS row_id, CAST(length(reference) AS INTEGER) AS length FROM transfer WHERE length(reference) > 100
  UNION ALL SELECT 'audit_log' AS table_name, 'too_long' AS rule, 'type' AS column_name, id AS row_id, CAST(length(type) AS INTEGER) AS length FROM audit_log WHERE length(type) > 50
)
