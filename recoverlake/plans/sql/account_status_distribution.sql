SELECT status, CAST(count(*) AS BIGINT) AS accounts,
       CAST(coalesce(sum(original_balance), 0) AS DECIMAL(28,2)) AS total_original_balance,
       CAST(coalesce(sum(current_balance), 0) AS DECIMAL(28,2)) AS total_current_balance,
       round_even(CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM accounts_clean) * 100.0 * 100.0, 0) / 100.0 AS share_pct
FROM accounts_clean GROUP BY status
