WITH l AS (SELECT DISTINCT * FROM ledger_txn),
     a AS (SELECT DISTINCT id, iban FROM account),
     s AS (
       SELECT l.account_id, strftime(l.transaction_date, '%Y-%m') AS month, a.iban, count(*) AS txn_count,
              CAST(coalesce(sum(CASE WHEN l.type_id = 2 THEN l.amount END), 0) AS DECIMAL(25,2)) AS deposits,
              CAST(coalesce(sum(CASE WHEN l.type_id = 1 THEN l.amount END), 0) AS DECIMAL(25,2)) AS withdrawals,
              CAST(coalesce(sum(CASE WHEN l.type_id = 3 THEN l.amount END), 0) AS DECIMAL(25,2)) AS transfers_out
       FROM l JOIN a ON a.id = l.account_id WHERE l.type_id IN (1, 2, 3) GROUP BY 1, 2, 3)
SELECT *, CAST(deposits - withdrawals - transfers_out AS DECIMAL(27,2)) AS net_flow FROM s
