SELECT payment_id, strftime(payment_date, '%Y-%m-%d') AS payment_date_text FROM payments_clean
