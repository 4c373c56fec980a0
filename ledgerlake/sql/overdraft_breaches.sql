WITH r AS (SELECT DISTINCT * FROM transfer_request),
     v AS (
       SELECT * FROM r
       WHERE from_account IN (SELECT id FROM account) AND to_account IN (SELECT id FROM account)
         AND initiated_by IN (SELECT id FROM bank_user)),
     legs AS (
       SELECT request_id, requested_at, from_account AS acct, -amount AS delta, 0 AS leg, from_account <> to_account AS nonself FROM v
       UNION ALL
       SELECT request_id, requested_at, to_account, amount, 1, false FROM v),
     run AS (
       SELECT legs.*, a.balance + sum(delta) OVER (PARTITION BY acct ORDER BY requested_at, request_id, leg
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS bal,
              a.overdrawn_limit
       FROM legs JOIN (SELECT DISTINCT id, balance, overdrawn_limit FROM account) a ON a.id = legs.acct),
     b AS (SELECT * FROM run WHERE leg = 0 AND nonself AND bal < -overdrawn_limit)
SELECT request_id, acct AS account_id, CAST(bal AS DECIMAL(25,2)) AS balance_after, overdrawn_limit,
       (requested_at, request_id) = (SELECT min((requested_at, request_id)) FROM b) AS first
FROM b
