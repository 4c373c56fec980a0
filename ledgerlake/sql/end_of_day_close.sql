WITH RECURSIVE
  r AS (SELECT DISTINCT * FROM transfer_request),
  v AS (
    SELECT request_id, from_account, to_account, CAST(amount * 100 AS BIGINT) AS amt,
           row_number() OVER (ORDER BY requested_at, request_id) AS seq
    FROM r
    WHERE from_account IN (SELECT id FROM account) AND to_account IN (SELECT id FROM account)
      AND initiated_by IN (SELECT id FROM bank_user)),
  a AS (SELECT DISTINCT id, CAST(balance * 100 AS BIGINT) AS bal, CAST(overdrawn_limit * 100 AS BIGINT) AS lim FROM account),
  lims AS (SELECT map(list(id), list(lim)) AS lim FROM a),
  steps(seq, bal, request_id, approved, balance_after) AS (
    SELECT CAST(0 AS BIGINT), (SELECT map(list(id), list(bal)) FROM a), CAST(NULL AS BIGINT), CAST(NULL AS BOOLEAN), CAST(NULL AS BIGINT)
    UNION ALL
    SELECT d.seq, d.new_bal, d.request_id, d.ok, d.new_bal[d.from_account]
    FROM (
      SELECT v.seq, v.request_id, v.from_account, ok,
             CASE WHEN ok AND v.from_account <> v.to_account
                  THEN map_concat(s.bal, MAP([v.from_account, v.to_account], [s.bal[v.from_account] - v.amt, s.bal[v.to_account] + v.amt]))
                  ELSE s.bal END AS new_bal
      FROM steps s JOIN v ON v.seq = s.seq + 1,
           LATERAL (SELECT v.from_account = v.to_account
                           OR s.bal[v.from_account] - v.amt >= -(SELECT lim FROM lims)[v.from_account] AS ok)
    ) d),
  final AS (SELECT bal FROM steps ORDER BY seq DESC LIMIT 1),
  worth AS (
    SELECT p.account_id AS id, sum(CAST(round(p.nb_shares * s.unit_value, 2) AS DECIMAL(25,2))) AS stock_value
    FROM (SELECT DISTINCT * FROM portfolio) p JOIN stock_market s ON s.id = p.stock_market_id GROUP BY 1),
  closed AS (
    SELECT a.id, a.bank_id, a.balance, CAST((SELECT bal FROM final)[a.id] AS DECIMAL(25,0)) / 100 AS closing, coalesce(w.stock_value, 0) AS stock_value
    FROM (SELECT DISTINCT * FROM account) a LEFT JOIN worth w ON w.id = a.id)
SELECT bank_id, count(*) AS accounts, sum(balance) AS opening_balance, CAST(sum(closing) AS DECIMAL(25,2)) AS closing_balance,
       CAST(sum(stock_value) AS DECIMAL(25,2)) AS stock_value, count(*) FILTER (closing < 0) AS overdrawn_accounts
FROM closed GROUP BY bank_id
