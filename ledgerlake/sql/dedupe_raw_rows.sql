SELECT table_name, rows_in, rows_out, rows_in - rows_out AS removed FROM (
  SELECT 'country' AS table_name, (SELECT count(*) FROM country) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM country)) AS rows_out
  UNION ALL SELECT 'bank' AS table_name, (SELECT count(*) FROM bank) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM bank)) AS rows_out
  UNION ALL SELECT 'stock_market' AS table_name, (SELECT count(*) FROM stock_market) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM stock_market)) AS rows_out
  UNION ALL SELECT 'bank_user' AS table_name, (SELECT count(*) FROM bank_user) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_user)) AS rows_out
  UNION ALL SELECT 'account' AS table_name, (SELECT count(*) FROM account) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM account)) AS rows_out
  UNION ALL SELECT 'bank_card' AS table_name, (SELECT count(*) FROM bank_card) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_card)) AS rows_out
  UNION ALL SELECT 'portfolio' AS table_name, (SELECT count(*) FROM portfolio) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM portfolio)) AS rows_out
  UNION ALL SELECT 'ledger_txn' AS table_name, (SELECT count(*) FROM ledger_txn) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM ledger_txn)) AS rows_out
  UNION ALL SELECT 'withdrawal' AS table_name, (SELECT count(*) FROM withdrawal) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM withdrawal)) AS rows_out
  UNION ALL SELECT 'transfer' AS table_name, (SELECT count(*) FROM transfer) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM transfer)) AS rows_out
  UNION ALL SELECT 'audit_log' AS table_name, (SELECT count(*) FROM audit_log) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM audit_log)) AS rows_out
  UNION ALL SELECT 'transfer_request' AS table_name, (SELECT count(*) FROM transfer_request) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM transfer_request)) AS rows_out
)
