WITH a AS (SELECT DISTINCT id, stock_value FROM account),
     v AS (
       SELECT p.account_id, sum(round(p.nb_shares * s.unit_value, 2)) AS mv
       FROM (SELECT DISTINCT * FROM portfolio) p JOIN (SELECT DISTINCT id, unit_value FROM stock_market) s ON s.id = p.stock_market_id
       GROUP BY 1)
SELECT a.id, a.stock_value AS old_stock_value, CAST(coalesce(v.mv, 0) AS DECIMAL(25,2)) AS new_stock_value
FROM a LEFT JOIN v ON v.account_id = a.id
