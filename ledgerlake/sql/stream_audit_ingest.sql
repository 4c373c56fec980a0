SELECT DISTINCT id, user_id, upper(trim(type)) AS type, amount, transaction_date FROM audit_log
