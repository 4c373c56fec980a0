WITH l AS (SELECT DISTINCT * FROM ledger_txn),
     a AS (SELECT DISTINCT id, owner FROM account),
     u AS (SELECT DISTINCT id FROM bank_user),
     s AS (
       SELECT u.id AS user_id,
              CAST(coalesce(sum(CASE WHEN l.type_id = 2 THEN l.amount END), 0) AS DECIMAL(25,2)) AS deposits_total,
              CAST(coalesce(sum(CASE WHEN l.type_id = 1 THEN l.amount END), 0) AS DECIMAL(25,2)) AS withdrawals_total,
              CAST(coalesce(sum(CASE WHEN l.type_id = 3 THEN l.amount END), 0) AS DECIMAL(25,2)) AS transfers_out_total
       FROM l JOIN a ON a.id = l.account_id JOIN u ON u.id = a.owner
       WHERE l.type_id IN (1, 2, 3) GROUP BY u.id)
SELECT *, CAST(deposits_total - withdrawals_total - transfers_out_total AS DECIMAL(27,2)) AS net_flow FROM s
