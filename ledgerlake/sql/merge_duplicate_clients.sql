WITH
  u AS (SELECT DISTINCT id, lower(strip_accents(trim(email, E' \t\n\r\f\v'))) AS k FROM bank_user WHERE email IS NOT NULL),
  g AS (SELECT list_sort(list(id)) AS ids FROM u WHERE k <> '' GROUP BY k HAVING count(*) >= 2),
  m AS (SELECT ids[1] AS user_id, unnest(ids[2:]) AS old FROM g),
  a AS (SELECT user_id, count(*) AS n FROM (SELECT DISTINCT * FROM account) t JOIN m ON t.owner = m.old GROUP BY 1),
  t AS (SELECT user_id, count(*) AS n FROM (SELECT DISTINCT * FROM transfer) t JOIN m ON t.user_destination_id = m.old GROUP BY 1),
  l AS (SELECT m.user_id, count(*) AS n FROM (SELECT DISTINCT * FROM audit_log) t JOIN m ON t.user_id = m.old GROUP BY 1),
  r AS (SELECT user_id, count(*) AS n FROM (SELECT DISTINCT * FROM transfer_request) t JOIN m ON t.initiated_by = m.old GROUP BY 1),
  o AS (SELECT ids[1] AS user_id, count(DISTINCT id) AS n FROM g JOIN account ON list_contains(ids, owner) GROUP BY 1)
SELECT ids[1] AS user_id, ids[2:] AS merged_ids, coalesce(a.n, 0) AS accounts_moved, coalesce(t.n, 0) AS transfers_moved,
       coalesce(l.n, 0) AS audit_rows_moved, coalesce(r.n, 0) AS requests_moved, coalesce(o.n, 0) AS accounts
FROM g LEFT JOIN a ON a.user_id = ids[1] LEFT JOIN t ON t.user_id = ids[1] LEFT JOIN l ON l.user_id = ids[1]
LEFT JOIN r ON r.user_id = ids[1] LEFT JOIN o ON o.user_id = ids[1]
