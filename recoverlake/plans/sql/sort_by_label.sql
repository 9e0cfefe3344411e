, t AS (
    SELECT debt_age_bucket, CAST(count(account_id) AS BIGINT) AS accounts,
           CAST(coalesce(sum(original_balance), 0) AS DECIMAL(28,2)) AS total_original_balance,
           CAST(coalesce(sum(current_balance), 0) AS DECIMAL(28,2)) AS total_current_balance,
           round_even(avg(CAST(round_even(recovery_pct * 10000.0, 0) AS BIGINT)), 0) / 100.0 AS avg_recovery_pct
    FROM accounts_clean WHERE debt_age_bucket IS NOT NULL GROUP BY debt_age_bucket
)
SELECT CAST(row_number() OVER (ORDER BY debt_age_bucket) AS INTEGER) AS position, * FROM t
