WITH u AS (SELECT DISTINCT * FROM bank_user),
     k AS (SELECT *, lower(strip_accents(email)) AS key FROM u),
     f AS (SELECT key, min(id) AS first_id, max(id) AS last_id FROM k GROUP BY key)
SELECT f.first_id AS id, k.name, k.sex, k.age, k.email, k.phone_number, k.address, k.start_date
FROM f JOIN k ON k.key = f.key AND k.id = f.last_id
