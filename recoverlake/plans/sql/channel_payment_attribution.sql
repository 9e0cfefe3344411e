, ranked AS (
    SELECT p.amount, p.payment_date, lower(trim(t.channel)) AS channel, t.activity_date,
           row_number() OVER (PARTITION BY p.rowid_ ORDER BY t.activity_date DESC, t.logged_ts DESC, t.activity_id DESC) AS rn
    FROM (SELECT *, row_number() OVER () AS rowid_ FROM payments_clean WHERE payment_date IS NOT NULL) p
    LEFT JOIN activities_clean t ON t.account_id = p.account_id AND t.activity_date <= p.payment_date
),
lc AS (
    SELECT amount, CASE WHEN payment_date - activity_date <= 30 AND channel IS NOT NULL THEN channel END AS ch,
           payment_date - activity_date AS days_before
    FROM ranked WHERE rn = 1
)
SELECT ch AS channel, CAST(count(*) AS BIGINT) AS payments, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount,
       round_even(avg(CASE WHEN ch IS NOT NULL THEN days_before END) * 100.0, 0) / 100.0 AS avg_days
FROM lc GROUP BY ch
