WITH r AS (SELECT DISTINCT * FROM transfer_request)
SELECT request_id, 'UNKNOWN_FROM_ACCOUNT' AS reason, requested_at FROM r WHERE from_account NOT IN (SELECT id FROM account)
UNION ALL
SELECT request_id, 'UNKNOWN_TO_ACCOUNT', requested_at FROM r WHERE to_account NOT IN (SELECT id FROM account)
UNION ALL
SELECT request_id, 'UNKNOWN_INITIATOR', requested_at FROM r WHERE initiated_by NOT IN (SELECT id FROM bank_user)
