SELECT DISTINCT * FROM (
  SELECT 'bank' AS table_name, 'foreign_key' AS rule, 'country_id' AS column_name, c.id AS row_id FROM bank c WHERE c.country_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM country p WHERE p.id = c.country_id)
  UNION ALL SELECT 'bank_card' AS table_name, 'foreign_key' AS rule, 'country_id' AS column_name, c.id AS row_id FROM bank_card c WHERE c.country_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM country p WHERE p.id = c.country_id)
  UNION ALL SELECT 'account' AS table_name, 'foreign_key' AS rule, 'owner' AS column_name, c.id AS row_id FROM account c WHERE c.owner IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bank_user p WHERE p.id = c.owner)
  UNION ALL SELECT 'transfer' AS table_name, 'foreign_key' AS rule, 'user_destination_id' AS column_name, c.id AS row_id FROM transfer c WHERE c.user_destination_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bank_user p WHERE p.id = c.user_destination_id)
  UNION ALL SELECT 'audit_log' AS table_name, 'foreign_key' AS rule, 'user_id' AS column_name, c.id AS row_id FROM audit_log c WHERE c.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bank_user p WHERE p.id = c.user_id)
  UNION ALL SELECT 'transfer_request' AS table_name, 'foreign_key' AS rule, 'initiated_by' AS column_name, c.request_id AS row_id FROM transfer_request c WHERE c.initiated_by IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bank_user p WHERE p.id = c.initiated_by)
  UNION ALL SELECT 'account' AS table_name, 'foreign_key' AS rule, 'bank_id' AS column_name, c.id AS row_id FROM account c WHERE c.bank_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bank p WHERE p.id = c.bank_id)
  UNION ALL SELECT 'bank_card' AS table_name, 'foreign_key' AS rule, 'account_id' AS column_name, c.id AS row_id FROM bank_card c WHERE c.account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM account p WHERE p.id = c.account_id)
  UNION ALL SELECT 'portfolio' AS table_name, 'foreign_key' AS rule, 'account_id' AS column_name, c.id AS row_id FROM portfolio c WHERE c.account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM account p WHERE p.id = c.account_id)
  UNION ALL SELECT 'ledger_txn' AS table_name, 'foreign_key' AS rule, 'account_id' AS column_name, c.id AS row_id FROM ledger_txn c WHERE c.account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM account p WHERE p.id = c.account_id)
  UNION ALL SELECT 'transfer_request' AS table_name, 'foreign_key' AS rule, 'from_account' AS column_name, c.request_id AS row_id FROM transfer_request c WHERE c.from_account IS NOT NULL AND NOT EXISTS (SELECT 1 FROM account p WHERE p.id = c.from_account)
  UNION ALL SELECT 'transfer_request' AS table_name, 'foreign_key' AS rule, 'to_account' AS column_name, c.request_id AS row_id FROM transfer_request c WHERE c.to_account IS NOT NULL AND NOT EXISTS (SELECT 1 FROM account p WHERE p.id = c.to_account)
  UNION ALL SELECT 'portfolio' AS table_name, 'foreign_key' AS rule, 'stock_market_id' AS column_name, c.id AS row_id FROM portfolio c WHERE c.stock_market_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stock_market p WHERE p.id = c.stock_market_id)
  UNION ALL SELECT 'withdrawal' AS table_name, 'foreign_key' AS rule, 'transaction_id' AS column_name, c.id AS row_id FROM withdrawal c WHERE c.transaction_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ledger_txn p WHERE p.id = c.transaction_id)
  UNION ALL SELECT 'transfer' AS table_name, 'foreign_key' AS rule, 'transaction_id' AS column_name, c.id AS row_id FROM transfer c WHERE c.transaction_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ledger_txn p WHERE p.id = c.transaction_id)
  UNION ALL SELECT 'ledger_txn' AS table_name, 'foreign_key' AS rule, 'type_id' AS column_name, c.id AS row_id FROM ledger_txn c WHERE c.type_id IS NOT NULL AND type_id NOT IN (1, 2, 3)
)
