SELECT DISTINCT * FROM (
  SELECT 'country' AS table_name, 'not_null' AS rule, 'id' AS column_name, id AS row_id FROM country WHERE id IS NULL
  UNION ALL SELECT 'country' AS table_name, 'not_null' AS rule, 'name' AS column_name, id AS row_id FROM country WHERE name IS NULL
  UNION ALL SELECT 'country' AS table_name, 'not_null' AS rule, 'currency' AS column_name, id AS row_id FROM country WHERE currency IS NULL
  UNION ALL SELECT 'country' AS table_name, 'not_null' AS rule, 'withdrawal_rate' AS column_name, id AS row_id FROM country WHERE withdrawal_rate IS NULL
  UNION ALL SELECT 'bank' AS table_name, 'not_null' AS rule, 'id' AS column_name, id AS row_id FROM bank WHERE id IS NULL
  UNION ALL SELECT 'bank' AS table_name, 'not_null' AS rule, 'name' AS column_name, id AS row_id FROM bank WHERE name IS NULL
  UNION ALL SELECT 'bank' AS table_name, 'not_null' AS rule, 'country_id' AS column_name, id AS row_id FROM bank WHERE country_id IS NULL
  UNION ALL SELECT 'bank' AS table_name, 'not_null' AS rule, 'currency' AS column_name, id AS row_id FROM bank WHERE currency IS NULL
  UNION ALL SELECT 'bank' AS table_name, 'not_null' AS rule, 'withdrawal_limit' AS column_name, id AS row_id FROM bank WHERE withdrawal_limit IS NULL
  UNION ALL SELECT 'stock_market' AS table_name, 'not_null' AS rule, 'id' AS column_name, id AS row_id FROM stock_market WHERE id IS NULL
  UNION ALL SELECT 'stock_market' AS table_name, 'not_null' AS rule, 'stock_name' AS column_name, id AS row_id FROM stock_market WHERE stock_name IS NULL
  UNION ALL SELECT 'stock_market' AS table_name, 'not_null' AS rule, 'unit_value' AS column_name, id AS row_id FROM stock_market WHERE unit_value IS NULL
  UNION ALL SELECT 'stock_market' AS table_name, 'not_null' AS rule, 'evolution_daily' AS column_name, id AS row_id FROM stock_market WHERE evolution_daily IS NULL
  UNION ALL SELECT 'bank_user' AS table_name, 'not_null' AS rule, 'id' AS column_name, id AS row_id FROM bank_user WHERE id IS NULL
  UNION ALL SELECT 'bank_user' AS table_name, 'not_null' AS rule, 'name' AS column_name, id AS row_id FROM bank_user WHERE name IS NULL
  UNION ALL SELECT 'bank_user' AS table_name, 'not_null' AS rule, 'email' AS column_name, id AS row_id FROM bank_user WHERE email IS NULL
  UNION ALL SELECT 'bank_user' AS table_name, 'not_null' AS rule, 'start_date' AS column_name, id AS row_id FROM bank_user WHERE start_date IS NULL
  UNION ALL SELECT 'account' AS table_name, 'not_null' AS rule, 'id' AS column_name, id AS row_id FROM account WHERE id IS NULL
  UNION ALL SELECT 'account' AS table_name, 'not_null' AS rule, 'owner' AS column_name, id AS row_id FROM account WHERE owner IS NULL
  UNION ALL SELECT 'account' AS table_name, 'not_null' AS rule, 'bank_id' AS column_name, id AS row_id FROM account WHERE bank_id IS NULL
  UNION ALL SELECT 'account' AS table_name, 'not_null' AS rule, 'status' AS column_name, id AS row_id FROM account WHERE status IS NULL
  UNION ALL SELECT 'account' AS table_name, 'not_null' AS rule, 'start_date' AS column_name, id AS row_id FROM account WHERE start_date IS NULL
  UNION ALL SELECT 'account' AS table_name, 'not_null' AS rule, 'iban' AS column_name, id AS row_id FROM account WHERE iban IS NULL
  UNION ALL SELECT 'account' AS table_name, 'not_null' AS rule, 'transfer_limit' AS column_name, id AS row_id FROM account WHERE transfer_limit IS NULL
  UNION ALL SELECT 'account' AS table_name, 'not_null' AS rule, 'withdrawal_limit' AS column_name, id AS row_id FROM account WHERE withdrawal_limit IS NULL
  UNION ALL SELECT 'account' AS table_name, 'not_null' AS rule, 'overdrawn_limit' AS column_name, id AS row_id FROM account WHERE overdrawn_limit IS NULL
  UNION ALL SELECT 'account' AS table_name, 'not_null' AS rule, 'balance' AS column_name, id AS row_id FROM account WHERE balance IS NULL
  UNION ALL SELECT 'account' AS table_name, 'not_null' AS rule, 'stock_value' AS column_name, id AS row_id FROM account WHERE stock_value IS NULL
  UNION ALL SELECT 'bank_card' AS table_name, 'not_null' AS rule, 'id' AS column_name, id AS row_id FROM bank_card WHERE id IS NULL
  UNION ALL SELECT 'bank_card' AS table_name, 'not_null' AS rule, 'number' AS column_name, id AS row_id FROM bank_card WHERE number IS NULL
  UNION ALL SELECT 'bank_card' AS table_name, 'not_null' AS rule, 'account_id' AS column_name, id AS row_id FROM bank_card WHERE account_id IS NULL
  UNION ALL SELECT 'bank_card' AS table_name, 'not_null' AS rule, 'type' AS column_name, id AS row_id FROM bank_card WHERE type IS NULL
  UNION ALL SELECT 'bank_card' AS table_name, 'not_null' AS rule, 'deposit_limit' AS column_name, id AS row_id FROM bank_card WHERE deposit_limit IS NULL
  UNION ALL SELECT 'bank_card' AS table_name, 'not_null' AS rule, 'withdrawal_limit' AS column_name, id AS row_id FROM bank_card WHERE withdrawal_limit IS NULL
  UNION ALL SELECT 'bank_card' AS table_name, 'not_null' AS rule, 'payment_limit' AS column_name, id AS row_id FROM bank_card WHERE payment_limit IS NULL
  UNION ALL SELECT 'bank_card' AS table_name, 'not_null' AS rule, 'transaction_country_rate' AS column_name, id AS row_id FROM bank_card WHERE transaction_country_rate IS NULL
  UNION ALL SELECT 'portfolio' AS table_name, 'not_null' AS rule, 'id' AS column_name, id AS row_id FROM portfolio WHERE id IS NULL
  UNION ALL SELECT 'portfolio' AS table_name, 'not_null' AS rule, 'account_id' AS column_name, id AS row_id FROM portfolio WHERE account_id IS NULL
  UNION ALL SELECT 'portfolio' AS table_name, 'not_null' AS rule, 'stock_market_id' AS column_name, id AS row_id FROM portfolio WHERE stock_market_id IS NULL
  UNION ALL SELECT 'portfolio' AS table_name, 'not_null' AS rule, 'stock_name' AS column_name, id AS row_id FROM portfolio WHERE stock_name IS NULL
  UNION ALL SELECT 'portfolio' AS table_name, 'not_null' AS rule, 'unit_value' AS column_name, id AS row_id FROM portfolio WHERE unit_value IS NULL
  UNION ALL SELECT 'portfolio' AS table_name, 'not_null' AS rule, 'nb_shares' AS column_name, id AS row_id FROM portfolio WHERE nb_shares IS NULL
  UNION ALL SELECT 'portfolio' AS table_name, 'not_null' AS rule, 'total_stock_value' AS column_name, id AS row_id FROM portfolio WHERE total_stock_value IS NULL
  UNION ALL SELECT 'ledger_txn' AS table_name, 'not_null' AS rule, 'id' AS column_name, id AS row_id FROM ledger_txn WHERE id IS NULL
  UNION ALL SELECT 'ledger_txn' AS table_name, 'not_null' AS rule, 'account_id' AS column_name, id AS row_id FROM ledger_txn WHERE account_id IS NULL
  UNION ALL SELECT 'ledger_txn' AS table_name, 'not_null' AS rule, 'type_id' AS column_name, id AS row_id FROM ledger_txn WHERE type_id IS NULL
  UNION ALL SELECT 'ledger_txn' AS table_name, 'not_null' AS rule, 'amount' AS column_name, id AS row_id FROM ledger_txn WHERE amount IS NULL
  UNION ALL SELECT 'ledger_txn' AS table_name, 'not_null' AS rule, 'transaction_date' AS column_name, id AS row_id FROM ledger_txn WHERE transaction_date IS NULL
  UNION ALL SELECT 'withdrawal' AS table_name, 'not_null' AS rule, 'id' AS column_name, id AS row_id FROM withdrawal WHERE id IS NULL
  UNION ALL SELECT 'withdrawal' AS table_name, 'not_null' AS rule, 'transaction_id' AS column_name, id AS row_id FROM withdrawal WHERE transaction_id IS NULL
  UNION ALL SELECT 'withdrawal' AS table_name, 'not_null' AS rule, 'amount' AS column_name, id AS row_id FROM withdrawal WHERE amount IS NULL
  UNION ALL SELECT 'withdrawal' AS table_name, 'not_null' AS rule, 'rate' AS column_name, id AS row_id FROM withdrawal WHERE rate IS NULL
  UNION ALL SELECT 'withdrawal' AS table_name, 'not_null' AS rule, 'transaction_date' AS column_name, id AS row_id FROM withdrawal WHERE transaction_date IS NULL
  UNION ALL SELECT 'transfer' AS table_name, 'not_null' AS rule, 'id' AS column_name, id AS row_id FROM transfer WHERE id IS NULL
  UNION ALL SELECT 'transfer' AS table_name, 'not_null' AS rule, 'transaction_id' AS column_name, id AS row_id FROM transfer WHERE transaction_id IS NULL
  UNION ALL SELECT 'transfer' AS table_name, 'not_null' AS rule, 'amount' AS column_name, id AS row_id FROM transfer WHERE amount IS NULL
  UNION ALL SELECT 'transfer' AS table_name, 'not_null' AS rule, 'reference' AS column_name, id AS row_id FROM transfer WHERE reference IS NULL
  UNION ALL SELECT 'transfer' AS table_name, 'not_null' AS rule, 'user_destination_id' AS column_name, id AS row_id FROM transfer WHERE user_destination_id IS NULL
  UNION ALL SELECT 'transfer' AS table_name, 'not_null' AS rule, 'transaction_date' AS column_name, id AS row_id FROM transfer WHERE transaction_date IS NULL
  UNION ALL SELECT 'audit_log' AS table_name, 'not_null' AS rule, 'id' AS column_name, id AS row_id FROM audit_log WHERE id IS NULL
  UNION ALL SELECT 'audit_log' AS table_name, 'not_null' AS rule, 'user_id' AS column_name, id AS row_id FROM audit_log WHERE user_id IS NULL
  UNION ALL SELECT 'audit_log' AS table_name, 'not_null' AS rule, 'type' AS column_name, id AS row_id FROM audit_log WHERE type IS NULL
  UNION ALL SELECT 'audit_log' AS table_name, 'not_null' AS rule, 'transaction_date' AS column_name, id AS row_id FROM audit_log WHERE transaction_date IS NULL
  UNION ALL SELECT 'transfer_request' AS table_name, 'not_null' AS rule, 'request_id' AS column_name, request_id AS row_id FROM transfer_request WHERE request_id IS NULL
  UNION ALL SELECT 'transfer_request' AS table_name, 'not_null' AS rule, 'from_account' AS column_name, request_id AS row_id FROM transfer_request WHERE from_account IS NULL
  UNION ALL SELECT 'transfer_request' AS table_name, 'not_null' AS rule, 'to_account' AS column_name, request_id AS row_id FROM transfer_request WHERE to_account IS NULL
  UNION ALL SELECT 'transfer_request' AS table_name, 'not_null' AS rule, 'amount' AS column_name, request_id AS row_id FROM transfer_request WHERE amount IS NULL
  UNION ALL SELECT 'transfer_request' AS table_name, 'not_null' AS rule, 'initiated_by' AS column_name, request_id AS row_id FROM transfer_request WHERE initiated_by IS NULL
  UNION ALL SELECT 'transfer_request' AS table_name, 'not_null' AS rule, 'requested_at' AS column_name, request_id AS row_id FROM transfer_request WHERE requested_at IS NULL
)
