, b AS (SELECT DISTINCT ON (ptp_id) * FROM ptps_clean WHERE status = 'broken' AND promised_date IS NOT NULL),
c AS (
    SELECT b.ptp_id, b.account_id,
           coalesce((SELECT sum(y.amount) FROM payments_clean y WHERE y.account_id = b.account_id
                     AND y.payment_date > b.promised_date AND y.payment_date <= b.promised_date + 30), 0) > 0 AS cured
    FROM b
),
per AS (
    SELECT a.debt_age_bucket, count(*) AS n, count(*) FILTER (WHERE c.cured) AS cured
    FROM c LEFT JOIN accounts_clean a ON a.account_id IS NOT DISTINCT FROM c.account_id
    GROUP BY a.debt_age_bucket
)
SELECT debt_age_bucket, CAST(n AS BIGINT) AS broken_promises, CAST(cured AS BIGINT) AS cured,
       round_even(cured / n * 100.0 * 100.0, 0) / 100.0 AS cure_rate_pct
FROM per
