SELECT nullif(lower(trim(regexp_replace(original_creditor, '\s+', ' ', 'g'))), '') AS creditor,
       CAST(count(*) AS BIGINT) AS accounts,
       CAST(coalesce(sum(original_balance), 0) AS DECIMAL(28,2)) AS total_original_balance,
       CAST(coalesce(sum(current_balance), 0) AS DECIMAL(28,2)) AS total_current_balance,
       CAST(coalesce(sum(original_balance - current_balance), 0) AS DECIMAL(28,2)) AS total_recovered,
       round_even(avg(CAST(round_even(recovery_pct * 10000.0, 0) AS BIGINT)), 0) / 100.0 AS avg_recovery_pct
FROM accounts_clean GROUP BY 1
