WITH l AS (SELECT DISTINCT * FROM ledger_txn),
     a AS (SELECT DISTINCT id, owner, iban, withdrawal_limit, transfer_limit FROM account),
     u AS (SELECT DISTINCT id, name, email FROM bank_user),
     f AS (
       SELECT l.id AS transaction_id, u.name AS user_name, u.email, a.iban,
              CASE l.type_id WHEN 1 THEN 'Withdrawal' WHEN 2 THEN 'Deposit' WHEN 3 THEN 'Transfer' END AS transaction_type,
              l.amount, l.transaction_date,
              CASE WHEN l.amount > 5000 THEN 'HIGH_AMOUNT'
                   WHEN l.type_id = 1 AND l.amount > 0.8 * a.withdrawal_limit THEN 'NEAR_WITHDRAWAL_LIMIT'
                   WHEN l.type_id = 3 AND l.amount > 0.8 * a.transfer_limit THEN 'NEAR_TRANSFER_LIMIT' END AS reason
       FROM l JOIN a ON a.id = l.account_id JOIN u ON u.id = a.owner
       WHERE l.type_id IN (1, 2, 3))
SELECT * FROM f WHERE reason IS NOT NULL ORDER BY amount DESC, transaction_id
