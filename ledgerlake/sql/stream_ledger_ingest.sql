SELECT DISTINCT l.* FROM ledger_txn l
WHERE l.type_id IN (1, 2, 3) AND l.account_id IN (SELECT id FROM account)
