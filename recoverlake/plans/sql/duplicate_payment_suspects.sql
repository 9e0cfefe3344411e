SELECT account_id, payment_date, amount, CAST(count(DISTINCT payment_id) AS BIGINT) AS ids,
       CAST(count(*) AS BIGINT) AS rows, CAST(amount * count(*) AS DECIMAL(28,2)) AS total
FROM payments_clean WHERE account_id IS NOT NULL AND payment_date IS NOT NULL
GROUP BY account_id, payment_date, amount HAVING count(DISTINCT payment_id) >= 2
