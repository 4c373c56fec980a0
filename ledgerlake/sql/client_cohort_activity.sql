WITH l AS (SELECT DISTINCT account_id, strftime(transaction_date, '%Y-%m') AS activity_month FROM ledger_txn),
     a AS (SELECT DISTINCT id, owner FROM account),
     u AS (SELECT DISTINCT id, strftime(start_date, '%Y-%m') AS cohort FROM bank_user),
     sizes AS (SELECT cohort, count(DISTINCT id) AS cohort_size FROM u GROUP BY 1),
     act AS (SELECT DISTINCT u.id, u.cohort, l.activity_month FROM l JOIN a ON a.id = l.account_id JOIN u ON u.id = a.owner)
SELECT act.cohort, act.activity_month, sizes.cohort_size, count(*) AS active_clients
FROM act JOIN sizes USING (cohort) GROUP BY 1, 2, 3
