SELECT c.id AS card_id, c.account_id, c.country_id, c.transaction_country_rate AS stored_rate,
       k.withdrawal_rate AS current_rate,
       CASE WHEN k.withdrawal_rate IS NOT NULL THEN c.transaction_country_rate <> k.withdrawal_rate END AS rate_changed
FROM (SELECT DISTINCT * FROM bank_card) c LEFT JOIN (SELECT DISTINCT id, withdrawal_rate FROM country) k ON k.id = c.country_id
