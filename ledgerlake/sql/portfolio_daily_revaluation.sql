WITH v AS (
       SELECT p.account_id, round(p.nb_shares * s.unit_value, 2) AS now,
              round(CAST(p.nb_shares * s.unit_value AS DECIMAL(20,4)) * CAST(1 + s.evolution_daily / 100.0 AS DECIMAL(12,6)), 2) AS after
       FROM (SELECT DISTINCT * FROM portfolio) p
       JOIN (SELECT DISTINCT id, unit_value, evolution_daily FROM stock_market) s ON s.id = p.stock_market_id
       WHERE p.account_id IN (SELECT id FROM account))
SELECT account_id, count(*) AS positions, sum(now) AS current_value, sum(after) AS revalued_value, sum(after) - sum(now) AS value_change
FROM v GROUP BY account_id
