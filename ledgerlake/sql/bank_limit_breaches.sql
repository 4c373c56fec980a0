WITH l AS (SELECT DISTINCT * FROM ledger_txn),
     a AS (SELECT DISTINCT id, bank_id FROM account),
     k AS (SELECT DISTINCT id, withdrawal_limit FROM bank)
SELECT l.id AS transaction_id, l.account_id, a.bank_id, l.amount, l.transaction_date,
       k.withdrawal_limit AS bank_withdrawal_limit, CAST(l.amount - k.withdrawal_limit AS DECIMAL(16,2)) AS excess
FROM l JOIN a ON a.id = l.account_id JOIN k ON k.id = a.bank_id
WHERE l.type_id = 1 AND l.amount > k.withdrawal_limit
