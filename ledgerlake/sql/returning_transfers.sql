WITH
  sent AS (
    SELECT DISTINCT t.id AS transfer_id, l.id AS transaction_id, a.owner AS src, t.user_destination_id AS dst,
           l.amount, l.transaction_date AS moment
    FROM transfer t JOIN ledger_txn l ON l.id = t.transaction_id AND l.type_id = 3 JOIN account a ON a.id = l.account_id
    WHERE a.owner IN (SELECT id FROM bank_user) AND t.user_destination_id IN (SELECT id FROM bank_user)
      AND a.owner <> t.user_destination_id),
  step1 AS (SELECT transfer_id, src AS home, dst AS here, moment AS start, moment FROM sent),
  step2 AS (
    SELECT s.transfer_id, s.home, e.dst AS here, s.start, min(e.moment) AS moment FROM step1 s
    JOIN sent e ON e.src = s.here AND e.moment > s.moment AND e.moment <= s.start + INTERVAL 720 HOUR GROUP BY ALL),
  step3 AS (
    SELECT s.transfer_id, s.home, e.dst AS here, s.start, min(e.moment) AS moment FROM step2 s
    JOIN sent e ON e.src = s.here AND e.moment > s.moment AND e.moment <= s.start + INTERVAL 720 HOUR GROUP BY ALL),
  step4 AS (
    SELECT s.transfer_id, s.home, e.dst AS here, s.start, min(e.moment) AS moment FROM step3 s
    JOIN sent e ON e.src = s.here AND e.dst = s.home AND e.moment > s.moment AND e.moment <= s.start + INTERVAL 720 HOUR GROUP BY ALL),
  home AS (
    SELECT transfer_id, moment, 2 AS steps FROM step2 WHERE here = home
    UNION ALL SELECT transfer_id, moment, 3 FROM step3 WHERE here = home
    UNION ALL SELECT transfer_id, moment, 4 FROM step4),
  best AS (SELECT transfer_id, min({'moment': moment, 'steps': steps}) AS b FROM home GROUP BY transfer_id)
SELECT transfer_id, transaction_id, src AS sender_id, amount, sent.moment AS sent_at, b.moment AS returned_at, b.steps AS steps
FROM sent JOIN best USING (transfer_id)
