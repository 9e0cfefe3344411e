, bands(pos, discount_band, lo, hi) AS (
    VALUES (0, '0-30%', 0.0, 0.3), (1, '30-50%', 0.3, 0.5), (2, '50-70%', 0.5, 0.7), (3, '70%+', 0.7, 1.0)
),
j AS (
    SELECT b.discount_band, s.account_id, s.settled_amount, s.original_balance, a.recovery_pct
    FROM settlements_clean s
    JOIN bands b ON s.discount_pct > b.lo AND s.discount_pct <= b.hi AND isfinite(s.discount_pct)
    LEFT JOIN accounts_clean a ON a.account_id IS NOT DISTINCT FROM s.account_id
)
SELECT discount_band, CAST(count(*) AS BIGINT) AS settlements,
       CAST(count(DISTINCT account_id) + max(CASE WHEN account_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS accounts,
       round_even(avg(CAST(round_even(recovery_pct * 10000.0, 0) AS BIGINT)), 0) / 100.0 AS avg_recovery_pct,
       CASE WHEN sum(original_balance) <> 0 THEN
           round_even(CAST(sum(settled_amount) AS DOUBLE) / CAST(sum(original_balance) AS DOUBLE) * 100.0 * 100.0, 0) / 100.0 END AS settled_share_pct
FROM j GROUP BY discount_band
