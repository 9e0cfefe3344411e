, p AS (SELECT strftime(payment_date, '%Y-%m') AS month, sum(amount) AS v FROM payments_clean GROUP BY 1),
s AS (SELECT strftime(settlement_date, '%Y-%m') AS month, sum(settled_amount) AS v FROM settlements_clean GROUP BY 1),
m AS (
    SELECT coalesce(p.month, s.month) AS month, coalesce(p.v, 0) AS pv, coalesce(s.v, 0) AS sv
    FROM p FULL OUTER JOIN s ON p.month IS NOT DISTINCT FROM s.month
)
SELECT coalesce(month, 'unknown') AS month_label,
       'R' || format('{:,.2f}', CAST(pv AS DOUBLE)) AS payments_text,
       'R' || format('{:,.2f}', CAST(sv AS DOUBLE)) AS settlements_text,
       'R' || format('{:,.2f}', CAST(pv + sv AS DOUBLE)) AS total_text
FROM m
