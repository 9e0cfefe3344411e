, deb AS (SELECT DISTINCT ON (debtor_id) debtor_id, region, employment_status FROM debtors),
act AS (SELECT account_id, count(*) AS n, max(activity_date) AS last_d FROM activities_clean GROUP BY account_id),
pro AS (SELECT account_id, count(*) AS n, count(*) FILTER (WHERE status = 'kept') AS kept FROM ptps_clean GROUP BY account_id),
pay AS (SELECT account_id, sum(amount) AS paid, max(payment_date) AS last_d FROM payments_clean GROUP BY account_id),
stl AS (SELECT account_id, sum(settled_amount) AS settled FROM settlements_clean GROUP BY account_id)
SELECT a.account_id, a.debtor_id, d.region, d.employment_status, a.original_balance, a.current_balance,
       a.recovery_pct, CAST(coalesce(act.n, 0) AS BIGINT) AS activities, act.last_d AS last_activity_date,
       CAST(coalesce(pro.n, 0) AS BIGINT) AS promises, CAST(coalesce(pro.kept, 0) AS BIGINT) AS kept,
       CAST(coalesce(pay.paid, 0) AS DECIMAL(28,2)) AS paid, pay.last_d AS last_payment_date,
       CAST(coalesce(stl.settled, 0) AS DECIMAL(28,2)) AS settled
FROM accounts_clean a
LEFT JOIN deb d ON d.debtor_id = a.debtor_id
LEFT JOIN act ON act.account_id IS NOT DISTINCT FROM a.account_id
LEFT JOIN pro ON pro.account_id IS NOT DISTINCT FROM a.account_id
LEFT JOIN pay ON pay.account_id IS NOT DISTINCT FROM a.account_id
LEFT JOIN stl ON stl.account_id IS NOT DISTINCT FROM a.account_id
