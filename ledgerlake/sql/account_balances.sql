SELECT DISTINCT id, iban, balance FROM account WHERE id IN (1, 3)
