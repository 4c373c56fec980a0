WITH r AS (SELECT DISTINCT * FROM transfer_request),
     v AS (
       SELECT * FROM r
       WHERE from_account IN (SELECT id FROM account) AND to_account IN (SELECT id FROM account)
         AND initiated_by IN (SELECT id FROM bank_user))
SELECT (SELECT coalesce(max(id), 0) FROM audit_log) + row_number() OVER (ORDER BY requested_at, request_id) AS id,
       initiated_by AS user_id, 'TRANSFER' AS type, amount, requested_at AS transaction_date
FROM v
