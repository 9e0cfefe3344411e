, r AS (SELECT account_id, placement_date, CAST(DATE '2026-06-01' - placement_date AS INTEGER) AS d FROM accounts_clean)
SELECT account_id, placement_date, d AS days_overdue,
       CASE WHEN d <= 30 THEN '0-30' WHEN d <= 60 THEN '31-60' WHEN d <= 90 THEN '61-90'
            WHEN d <= 180 THEN '91-180' WHEN d <= 365 THEN '181-365' WHEN d > 365 THEN '365+' END AS debt_age_bucket
FROM r
