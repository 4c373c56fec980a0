WITH r AS (SELECT DISTINCT * FROM transfer_request),
     v AS (
       SELECT * FROM r
       WHERE from_account IN (SELECT id FROM account) AND to_account IN (SELECT id FROM account)
         AND initiated_by IN (SELECT id FROM bank_user)),
     d AS (SELECT from_account AS id, -amount AS delta FROM v UNION ALL SELECT to_account, amount FROM v),
     n AS (SELECT id, sum(delta) AS net FROM d GROUP BY 1)
SELECT a.id, a.balance, CAST(a.balance + n.net AS DECIMAL(25,2)) AS tentative_balance
FROM (SELECT DISTINCT id, balance FROM account) a JOIN n USING (id)
