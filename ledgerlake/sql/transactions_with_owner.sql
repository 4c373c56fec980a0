WITH l AS (SELECT DISTINCT * FROM ledger_txn),
     a AS (SELECT DISTINCT id, owner FROM account),
     u AS (SELECT DISTINCT id, name FROM bank_user)
SELECT l.id, l.account_id, l.type_id, l.amount, l.transaction_date, u.name
FROM l JOIN a ON a.id = l.account_id JOIN u ON u.id = a.owner
WHERE l.type_id = 1
