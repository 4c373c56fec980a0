WITH l AS (SELECT DISTINCT * FROM ledger_txn),
     a AS (SELECT DISTINCT id FROM account),
     s AS (
       SELECT l.id, l.account_id, l.transaction_date,
              CAST(CASE WHEN l.type_id = 2 THEN l.amount ELSE -l.amount END AS DECIMAL(16,2)) AS signed_amount
       FROM l WHERE l.type_id IN (1, 2, 3) AND l.account_id IN (SELECT id FROM a))
SELECT *, CAST(sum(signed_amount) OVER (PARTITION BY account_id ORDER BY transaction_date, id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(25,2)) AS running_flow
FROM s
