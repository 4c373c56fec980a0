WITH a AS (SELECT DISTINCT id, owner, balance, overdrawn_limit FROM account),
     u AS (SELECT DISTINCT id, name FROM bank_user)
SELECT a.id AS account_id, a.owner, u.name AS owner_name, a.balance, a.overdrawn_limit,
       CAST(-a.overdrawn_limit - a.balance AS DECIMAL(16,2)) AS shortfall
FROM a LEFT JOIN u ON u.id = a.owner WHERE a.balance < -a.overdrawn_limit
