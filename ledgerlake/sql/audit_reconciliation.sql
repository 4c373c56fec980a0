WITH l AS (
       SELECT l.id AS transaction_id, CASE l.type_id WHEN 1 THEN 'WITHDRAWAL' WHEN 2 THEN 'DEPOSIT' ELSE 'TRANSFER' END AS type,
              l.amount, l.transaction_date, a.owner AS owner_id
       FROM (SELECT DISTINCT * FROM ledger_txn) l JOIN (SELECT DISTINCT id, owner FROM account) a ON a.id = l.account_id
       WHERE l.type_id IN (1, 2, 3)),
     lk AS (SELECT *, row_number() OVER (PARTITION BY type, amount, transaction_date ORDER BY transaction_id) AS k FROM l),
     au AS (SELECT id AS audit_id, upper(trim(type)) AS type, amount, transaction_date, user_id AS initiator_id FROM (SELECT DISTINCT * FROM audit_log)),
     ak AS (SELECT *, row_number() OVER (PARTITION BY type, amount, transaction_date ORDER BY audit_id) AS k FROM au)
SELECT lk.transaction_id, ak.audit_id,
       CASE WHEN lk.transaction_id IS NOT NULL AND ak.audit_id IS NOT NULL THEN 'MATCHED'
            WHEN ak.audit_id IS NULL THEN 'NO_AUDIT' ELSE 'NO_LEDGER' END AS status,
       lk.owner_id, ak.initiator_id,
       CASE WHEN lk.transaction_id IS NOT NULL AND ak.audit_id IS NOT NULL THEN ak.initiator_id = lk.owner_id END AS initiator_is_owner
FROM lk FULL OUTER JOIN ak
  ON lk.type = ak.type AND lk.amount = ak.amount AND lk.transaction_date = ak.transaction_date AND lk.k = ak.k
