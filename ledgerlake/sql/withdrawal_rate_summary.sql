WITH w AS (
       SELECT l.id, l.amount, strftime(l.transaction_date, '%Y-%m') AS month, upper(trim(b.currency)) AS currency
       FROM (SELECT DISTINCT * FROM ledger_txn WHERE type_id = 1) l
       JOIN (SELECT DISTINCT id, bank_id FROM account) a ON a.id = l.account_id
       JOIN (SELECT DISTINCT id, currency FROM bank) b ON b.id = a.bank_id),
     r AS (
       SELECT w.currency, w.month, CAST(sum(w.amount * d.rate) AS DOUBLE) / nullif(CAST(sum(w.amount) AS DOUBLE), 0) AS mean_rate
       FROM w JOIN (SELECT DISTINCT * FROM withdrawal) d ON d.transaction_id = w.id
       GROUP BY ALL)
SELECT w.currency, w.month, count(*) AS withdrawals, sum(w.amount) AS total_amount, any_value(r.mean_rate) AS mean_rate
FROM w LEFT JOIN r ON r.currency = w.currency AND r.month = w.month
GROUP BY w.currency, w.month
