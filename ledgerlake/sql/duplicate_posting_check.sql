WITH l AS (SELECT DISTINCT * FROM ledger_txn)
SELECT account_id, type_id, amount, transaction_date, list_sort(list(DISTINCT id)) AS ids, count(DISTINCT id) AS copies
FROM l GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT id) >= 2
