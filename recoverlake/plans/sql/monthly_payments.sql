SELECT strftime(payment_date, '%Y-%m') AS month,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS payments_collected
FROM payments_clean GROUP BY 1
