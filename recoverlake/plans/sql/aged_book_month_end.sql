, ends AS (
    SELECT last_day(CAST(m AS DATE)) AS day FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2026-05-01', INTERVAL 1 MONTH) AS g(m)
),
balances AS (
    SELECT e.day, a.placement_date,
           CASE WHEN EXISTS (SELECT 1 FROM settlements_clean s WHERE s.account_id IS NOT DISTINCT FROM a.account_id AND s.settlement_date <= e.day)
                THEN 0
                ELSE a.original_balance - coalesce((SELECT sum(p.amount) FROM payments_clean p
                                                    WHERE p.account_id IS NOT DISTINCT FROM a.account_id AND p.payment_date <= e.day), 0)
           END AS outstanding
    FROM accounts_clean a JOIN ends e ON a.placement_date <= e.day
)
SELECT strftime(day, '%Y-%m') AS month,
       CASE WHEN day - placement_date <= 30 THEN '0-30' WHEN day - placement_date <= 60 THEN '31-60'
            WHEN day - placement_date <= 90 THEN '61-90' WHEN day - placement_date <= 180 THEN '91-180'
            WHEN day - placement_date <= 365 THEN '181-365' ELSE '365+' END AS debt_age_bucket,
       count(*) AS accounts, CAST(sum(outstanding) AS DECIMAL(28,2)) AS outstanding
FROM balances WHERE outstanding > 0
GROUP BY 1, 2
