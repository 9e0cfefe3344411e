, e AS (
    SELECT *, CAST(round_even(CAST(original_balance AS DOUBLE) * (1.0 - CASE WHEN isfinite(discount_pct) THEN discount_pct END) * 100.0, 0) / 100.0 AS DECIMAL(18,2)) AS expected
    FROM settlements_clean
)
SELECT settlement_id, account_id, settled_amount, expected, CAST(settled_amount - expected AS DECIMAL(18,2)) AS difference
FROM e WHERE expected IS NULL OR expected <> settled_amount
