WITH p AS (SELECT DISTINCT * FROM portfolio),
     s AS (SELECT DISTINCT id, stock_name, unit_value FROM stock_market)
SELECT p.id, p.account_id, p.stock_market_id, s.stock_name, s.unit_value, p.nb_shares,
       CAST(round(p.nb_shares * s.unit_value, 2) AS DECIMAL(25,2)) AS total_stock_value,
       (p.stock_name <> s.stock_name OR p.unit_value <> s.unit_value
        OR p.total_stock_value <> round(p.nb_shares * s.unit_value, 2)) AS changed
FROM p JOIN s ON s.id = p.stock_market_id
