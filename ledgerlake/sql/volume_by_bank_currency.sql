WITH l AS (SELECT DISTINCT * FROM ledger_txn),
     a AS (SELECT DISTINCT id, bank_id FROM account),
     b AS (SELECT DISTINCT id, currency FROM bank)
SELECT upper(trim(b.currency)) AS currency, strftime(l.transaction_date, '%Y-%m') AS month, l.type_id,
       count(*) AS txn_count, CAST(sum(l.amount) AS DECIMAL(25,2)) AS total_amount, count(DISTINCT l.account_id) AS accounts
FROM l JOIN a ON a.id = l.account_id JOIN b ON b.id = a.bank_id
WHERE l.type_id IN (1, 2, 3) GROUP BY 1, 2, 3
