, rev AS (
    SELECT strftime(payment_date, '%Y-%m') AS month, count(*) AS n, sum(-TRY_CAST(amount AS DECIMAL(18,2))) AS v
    FROM payments p
    WHERE amount < 0 AND isfinite(amount)
      AND EXISTS (SELECT 1 FROM accounts_clean k WHERE k.account_id IS NOT DISTINCT FROM p.account_id)
    GROUP BY 1
),
col AS (SELECT strftime(payment_date, '%Y-%m') AS month, sum(amount) AS v FROM payments_clean GROUP BY 1)
SELECT coalesce(rev.month, col.month) AS month, CAST(coalesce(rev.n, 0) AS BIGINT) AS reversals,
       CAST(coalesce(rev.v, 0) AS DECIMAL(28,2)) AS reversed_amount,
       CAST(coalesce(col.v, 0) AS DECIMAL(28,2)) AS collected,
       CAST(coalesce(col.v, 0) - coalesce(rev.v, 0) AS DECIMAL(28,2)) AS net_collected
FROM rev FULL OUTER JOIN col ON rev.month IS NOT DISTINCT FROM col.month
