WITH u AS (SELECT DISTINCT id, lower(strip_accents(trim(email))) AS k FROM bank_user WHERE email IS NOT NULL)
SELECT k AS email_key, list_sort(list(DISTINCT id)) AS user_ids, count(DISTINCT id) AS clients
FROM u GROUP BY k HAVING count(DISTINCT id) >= 2
