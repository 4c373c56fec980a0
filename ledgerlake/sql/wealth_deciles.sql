WITH a AS (SELECT DISTINCT id, balance, stock_value FROM account)
SELECT id AS account_id, CAST(balance + stock_value AS DECIMAL(16,2)) AS total_wealth,
       CAST(ntile(10) OVER (ORDER BY balance + stock_value, id) AS INTEGER) AS decile
FROM a
