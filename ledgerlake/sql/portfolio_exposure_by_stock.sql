WITH p AS (SELECT * FROM portfolio),
     s AS (SELECT DISTINCT id, stock_name, unit_value FROM stock_market),
     g AS (
       SELECT s.id AS stock_market_id, s.stock_name, count(DISTINCT p.account_id) AS holders,
              CAST(sum(p.nb_shares) AS BIGINT) AS total_shares, s.unit_value
       FROM p JOIN s ON s.id = p.stock_market_id GROUP BY s.id, s.stock_name, s.unit_value),
     v AS (SELECT *, CAST(round(total_shares * unit_value, 2) AS DECIMAL(25,2)) AS market_value FROM g)
SELECT stock_market_id, stock_name, holders, total_shares, market_value,
       CASE WHEN sum(market_value) OVER () <> 0 THEN CAST(market_value AS DOUBLE) / CAST(sum(market_value) OVER () AS DOUBLE) END AS share
FROM v
