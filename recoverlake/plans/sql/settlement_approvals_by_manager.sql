SELECT approved_by, CAST(count(*) AS BIGINT) AS settlements, CAST(count(DISTINCT account_id) AS BIGINT) AS accounts,
       round_even(avg(CAST(round_even(CASE WHEN isfinite(discount_pct) THEN discount_pct END * 10000.0, 0) AS BIGINT)), 0) / 100.0 AS avg_discount_pct,
       CAST(coalesce(sum(original_balance), 0) AS DECIMAL(28,2)) AS total_original,
       CAST(coalesce(sum(settled_amount), 0) AS DECIMAL(28,2)) AS total_settled,
       CAST(coalesce(sum(original_balance - settled_amount), 0) AS DECIMAL(28,2)) AS discount_given,
       CAST(count(*) FILTER (WHERE isfinite(discount_pct) AND discount_pct > 0.7) AS BIGINT) AS above_ceiling
FROM settlements_clean GROUP BY approved_by
