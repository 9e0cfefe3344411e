, pay AS (SELECT account_id, sum(amount) AS paid, count(*) AS n FROM payments_clean GROUP BY account_id),
stl AS (SELECT account_id, sum(settled_amount) AS settled FROM settlements_clean GROUP BY account_id)
SELECT a.account_id, a.original_balance, a.current_balance,
       CAST(coalesce(pay.paid, 0) AS DECIMAL(28,2)) AS paid,
       CAST(coalesce(stl.settled, 0) AS DECIMAL(28,2)) AS settled,
       CAST(coalesce(pay.n, 0) AS BIGINT) AS payments,
       CAST(a.original_balance - coalesce(pay.paid, 0) - coalesce(stl.settled, 0) - a.current_balance AS DECIMAL(28,2)) AS gap
FROM accounts_clean a
LEFT JOIN pay ON pay.account_id IS NOT DISTINCT FROM a.account_id
LEFT JOIN stl ON stl.account_id IS NOT DISTINCT FROM a.account_id
