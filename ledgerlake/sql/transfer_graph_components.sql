WITH RECURSIVE
  l AS (SELECT DISTINCT id, account_id FROM ledger_txn WHERE type_id = 3),
  t AS (SELECT DISTINCT id, transaction_id, user_destination_id FROM transfer),
  a AS (SELECT DISTINCT id, owner FROM account),
  pairs AS (
    SELECT DISTINCT a.owner AS src, t.user_destination_id AS dst
    FROM t JOIN l ON l.id = t.transaction_id JOIN a ON a.id = l.account_id
    WHERE t.user_destination_id IN (SELECT id FROM bank_user) AND a.owner <> t.user_destination_id),
  edges AS (SELECT src, dst FROM pairs UNION SELECT dst, src FROM pairs),
  reach(v, c) AS (
    SELECT src, src FROM edges
    UNION
    SELECT e.dst, r.c FROM reach r JOIN edges e ON e.src = r.v),
  comp AS (SELECT v AS user_id, min(c) AS component_id FROM reach GROUP BY v)
SELECT user_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM comp
