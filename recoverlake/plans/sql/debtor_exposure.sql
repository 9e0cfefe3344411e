, pay AS (SELECT account_id, sum(amount) AS v FROM payments_clean GROUP BY account_id),
stl AS (SELECT account_id, sum(settled_amount) AS v FROM settlements_clean GROUP BY account_id)
SELECT a.debtor_id, CAST(count(*) AS BIGINT) AS accounts,
       CAST(coalesce(sum(a.original_balance), 0) AS DECIMAL(28,2)) AS total_original_balance,
       CAST(coalesce(sum(a.current_balance), 0) AS DECIMAL(28,2)) AS total_current_balance,
       CAST(coalesce(sum(coalesce(pay.v, 0) + coalesce(stl.v, 0)), 0) AS DECIMAL(28,2)) AS cash_collected,
       CAST(count(DISTINCT a.original_creditor) AS BIGINT) AS creditors
FROM accounts_clean a
LEFT JOIN pay ON pay.account_id IS NOT DISTINCT FROM a.account_id
LEFT JOIN stl ON stl.account_id IS NOT DISTINCT FROM a.account_id
GROUP BY a.debtor_id
