WITH a AS (SELECT DISTINCT id, stock_value FROM account),
     v AS (
       SELECT p.account_id, count(*) AS positions, sum(round(p.nb_shares * s.unit_value, 2)) AS mv
       FROM (SELECT DISTINCT * FROM portfolio) p JOIN (SELECT DISTINCT id, unit_value FROM stock_market) s ON s.id = p.stock_market_id
       GROUP BY 1)
SELECT a.id AS account_id, a.stock_value AS stored_stock_value, coalesce(v.positions, 0) AS positions,
       CAST(coalesce(v.mv, 0) AS DECIMAL(25,2)) AS market_value,
       CAST(a.stock_value - coalesce(v.mv, 0) AS DECIMAL(26,2)) AS difference,
       a.stock_value - coalesce(v.mv, 0) = 0 AS matches
FROM a LEFT JOIN v ON v.account_id = a.id
