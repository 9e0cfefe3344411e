SELECT * FROM payments_clean
