, r AS (
    SELECT account_id, days_overdue, debt_age_bucket, CAST(DATE '2026-06-01' - placement_date AS INTEGER) AS days
    FROM accounts_clean
),
b AS (
    SELECT *, CASE WHEN days <= 30 THEN '0-30' WHEN days <= 60 THEN '31-60' WHEN days <= 90 THEN '61-90'
                   WHEN days <= 180 THEN '91-180' WHEN days <= 365 THEN '181-365' WHEN days > 365 THEN '365+' END AS bucket
    FROM r
)
SELECT account_id, days, bucket, coalesce(days_overdue = days AND debt_age_bucket = bucket, false) AS matches FROM b
