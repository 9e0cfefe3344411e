SELECT payment_id, payment_date, strftime(payment_date, '%Y-%m') AS month FROM payments_clean
