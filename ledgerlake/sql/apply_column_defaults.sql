SELECT id, owner, bank_id, 'active' AS status, DATE '2024-01-01' AS start_date, iban,
       CAST(0 AS DECIMAL(15,2)) AS transfer_limit, CAST(0 AS DECIMAL(15,2)) AS withdrawal_limit,
       CAST(0 AS DECIMAL(15,2)) AS overdrawn_limit, CAST(0 AS DECIMAL(15,2)) AS balance, CAST(0 AS DECIMAL(15,2)) AS stock_value
FROM (SELECT DISTINCT id, owner, bank_id, iban FROM account)
