WITH r AS (SELECT DISTINCT * FROM transfer_request),
     v AS (
       SELECT * FROM r
       WHERE from_account IN (SELECT id FROM account) AND to_account IN (SELECT id FROM account)
         AND initiated_by IN (SELECT id FROM bank_user))
SELECT request_id, (SELECT coalesce(max(id), 0) FROM ledger_txn) + row_number() OVER (ORDER BY requested_at, request_id) AS new_id
FROM v
