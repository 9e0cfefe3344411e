, deb AS (SELECT DISTINCT ON (debtor_id) debtor_id, region FROM debtors),
pay AS (SELECT account_id, sum(amount) AS v FROM payments_clean GROUP BY account_id),
stl AS (SELECT account_id, sum(settled_amount) AS v FROM settlements_clean GROUP BY account_id)
SELECT nullif(lower(trim(d.region)), '') AS region, CAST(count(*) AS BIGINT) AS accounts,
       CAST(coalesce(sum(a.original_balance), 0) AS DECIMAL(28,2)) AS total_original_balance,
       round_even(avg(CAST(round_even(a.recovery_pct * 10000.0, 0) AS BIGINT)), 0) / 100.0 AS avg_recovery_pct,
       CAST(coalesce(sum(coalesce(pay.v, 0) + coalesce(stl.v, 0)), 0) AS DECIMAL(28,2)) AS cash_collected
FROM accounts_clean a
LEFT JOIN deb d ON d.debtor_id = a.debtor_id
LEFT JOIN pay ON pay.account_id IS NOT DISTINCT FROM a.account_id
LEFT JOIN stl ON stl.account_id IS NOT DISTINCT FROM a.account_id
GROUP BY 1
