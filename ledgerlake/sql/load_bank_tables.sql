WITH violations AS (
WITH nn AS (SELECT DISTINCT * FROM (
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
)),
un AS (SELECT DISTINCT * FROM (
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
)),
fk AS (SELECT DISTINCT * FROM (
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
)),
dm AS (SELECT DISTINCT 'bank_user' AS table_name, 'domain' AS rule, 'sex' AS column_name, id AS row_id
FROM bank_user WHERE sex IS NOT NULL AND lower(strip_accents(sex)) NOT IN ('m', 'f', 'o')),
cb AS (SELECT DISTINCT * FROM (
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
)),
pk AS (SELECT 'country' AS table_name, 'primary_key' AS rule, 'id' AS column_name, r.id AS row_id, r.copies, d.variants = 1 AS identical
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
  JOIN (SELECT request_id, count(*) AS variants FROM (SELECT DISTINCT * FROM transfer_request) GROUP BY 1) d USING (request_id))
SELECT DISTINCT * FROM (
  SELECT * FROM nn UNION ALL SELECT * FROM un UNION ALL SELECT * FROM fk UNION ALL SELECT * FROM dm
  UNION ALL SELECT table_name, rule, column_name, row_id FROM cb
  UNION ALL SELECT table_name, rule, column_name, row_id FROM pk WHERE NOT identical)
)
SELECT table_name, rows_read, rows_distinct, rows_quarantined, rows_distinct - rows_quarantined AS rows_loaded FROM (
  SELECT 'country' AS table_name,
       (SELECT count(*) FROM country) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM country)) AS rows_distinct,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM country) d
         WHERE EXISTS (SELECT 1 FROM violations x WHERE x.table_name = 'country' AND x.row_id IS NOT DISTINCT FROM d.id)) AS rows_quarantined
  UNION ALL
  SELECT 'bank' AS table_name,
       (SELECT count(*) FROM bank) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM bank)) AS rows_distinct,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM bank) d
         WHERE EXISTS (SELECT 1 FROM violations x WHERE x.table_name = 'bank' AND x.row_id IS NOT DISTINCT FROM d.id)) AS rows_quarantined
  UNION ALL
  SELECT 'stock_market' AS table_name,
       (SELECT count(*) FROM stock_market) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM stock_market)) AS rows_distinct,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM stock_market) d
         WHERE EXISTS (SELECT 1 FROM violations x WHERE x.table_name = 'stock_market' AND x.row_id IS NOT DISTINCT FROM d.id)) AS rows_quarantined
  UNION ALL
  SELECT 'bank_user' AS table_name,
       (SELECT count(*) FROM bank_user) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_user)) AS rows_distinct,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_user) d
         WHERE EXISTS (SELECT 1 FROM violations x WHERE x.table_name = 'bank_user' AND x.row_id IS NOT DISTINCT FROM d.id)) AS rows_quarantined
  UNION ALL
  SELECT 'account' AS table_name,
       (SELECT count(*) FROM account) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM account)) AS rows_distinct,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM account) d
         WHERE EXISTS (SELECT 1 FROM violations x WHERE x.table_name = 'account' AND x.row_id IS NOT DISTINCT FROM d.id)) AS rows_quarantined
  UNION ALL
  SELECT 'bank_card' AS table_name,
       (SELECT count(*) FROM bank_card) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_card)) AS rows_distinct,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_card) d
         WHERE EXISTS (SELECT 1 FROM violations x WHERE x.table_name = 'bank_card' AND x.row_id IS NOT DISTINCT FROM d.id)) AS rows_quarantined
  UNION ALL
  SELECT 'portfolio' AS table_name,
       (SELECT count(*) FROM portfolio) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM portfolio)) AS rows_distinct,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM portfolio) d
         WHERE EXISTS (SELECT 1 FROM violations x WHERE x.table_name = 'portfolio' AND x.row_id IS NOT DISTINCT FROM d.id)) AS rows_quarantined
  UNION ALL
  SELECT 'ledger_txn' AS table_name,
       (SELECT count(*) FROM ledger_txn) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM ledger_txn)) AS rows_distinct,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM ledger_txn) d
         WHERE EXISTS (SELECT 1 FROM violations x WHERE x.table_name = 'ledger_txn' AND x.row_id IS NOT DISTINCT FROM d.id)) AS rows_quarantined
  UNION ALL
  SELECT 'withdrawal' AS table_name,
       (SELECT count(*) FROM withdrawal) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM withdrawal)) AS rows_distinct,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM withdrawal) d
         WHERE EXISTS (SELECT 1 FROM violations x WHERE x.table_name = 'withdrawal' AND x.row_id IS NOT DISTINCT FROM d.id)) AS rows_quarantined
  UNION ALL
  SELECT 'transfer' AS table_name,
       (SELECT count(*) FROM transfer) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM transfer)) AS rows_distinct,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM transfer) d
         WHERE EXISTS (SELECT 1 FROM violations x WHERE x.table_name = 'transfer' AND x.row_id IS NOT DISTINCT FROM d.id)) AS rows_quarantined
  UNION ALL
  SELECT 'audit_log' AS table_name,
       (SELECT count(*) FROM audit_log) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM audit_log)) AS rows_distinct,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM audit_log) d
         WHERE EXISTS (SELECT 1 FROM violations x WHERE x.table_name = 'audit_log' AND x.row_id IS NOT DISTINCT FROM d.id)) AS rows_quarantined
  UNION ALL
  SELECT 'transfer_request' AS table_name,
       (SELECT count(*) FROM transfer_request) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM transfer_request)) AS rows_distinct,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM transfer_request) d
         WHERE EXISTS (SELECT 1 FROM violations x WHERE x.table_name = 'transfer_request' AND x.row_id IS NOT DISTINCT FROM d.request_id)) AS rows_quarantined
)
