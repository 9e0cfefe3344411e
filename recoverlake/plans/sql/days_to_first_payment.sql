, daily AS (SELECT account_id, payment_date, sum(amount) AS v FROM payments_clean WHERE payment_date IS NOT NULL GROUP BY 1, 2),
first AS (SELECT account_id, min(payment_date) AS d, arg_min(v, payment_date) AS v FROM daily GROUP BY 1)
SELECT a.account_id, a.debt_age_bucket, f.d AS first_payment_date,
       CAST(f.d - a.placement_date AS INTEGER) AS days_to_first_payment, CAST(f.v AS DECIMAL(28,2)) AS first_amount
FROM accounts_clean a LEFT JOIN first f ON f.account_id IS NOT DISTINCT FROM a.account_id
