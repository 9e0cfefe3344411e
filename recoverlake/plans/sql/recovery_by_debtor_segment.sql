, deb AS (SELECT DISTINCT ON (debtor_id) debtor_id, age_band, employment_status FROM debtors)
SELECT d.age_band, d.employment_status, CAST(count(*) AS BIGINT) AS accounts,
       CAST(coalesce(sum(a.current_balance), 0) AS DECIMAL(28,2)) AS total_current_balance,
       round_even(avg(CAST(round_even(a.recovery_pct * 10000.0, 0) AS BIGINT)), 0) / 100.0 AS avg_recovery_pct
FROM accounts_clean a LEFT JOIN deb d ON d.debtor_id = a.debtor_id
GROUP BY 1, 2
