SELECT settlement_id, original_balance, discount_pct,
       CAST(round_even(CAST(original_balance AS DOUBLE) * (1.0 - CASE WHEN isfinite(discount_pct) THEN discount_pct END) * 100.0, 0) / 100.0 AS DECIMAL(18,2)) AS discounted_amount
FROM settlements_clean
