WITH r AS (SELECT DISTINCT * FROM transfer_request),
     d AS (SELECT from_account AS id, -amount AS delta FROM r UNION ALL SELECT to_account, amount FROM r),
     n AS (SELECT id, sum(delta) AS net FROM d GROUP BY 1)
SELECT a.id, CAST(a.balance + coalesce(n.net, 0) AS DECIMAL(25,2)) AS balance
FROM (SELECT DISTINCT id, balance FROM account) a LEFT JOIN n USING (id)
