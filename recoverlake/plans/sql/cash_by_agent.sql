, pay AS (SELECT account_id, sum(amount) AS v FROM payments_clean GROUP BY account_id),
stl AS (SELECT account_id, sum(settled_amount) AS v FROM settlements_clean GROUP BY account_id),
book AS (SELECT sum(current_balance) AS total FROM accounts_clean),
per AS (
    SELECT a.assigned_agent, count(*) AS accounts, coalesce(sum(pay.v), 0) AS p, coalesce(sum(stl.v), 0) AS s,
           coalesce(sum(a.current_balance), 0) AS cur
    FROM accounts_clean a
    LEFT JOIN pay ON pay.account_id IS NOT DISTINCT FROM a.account_id
    LEFT JOIN stl ON stl.account_id IS NOT DISTINCT FROM a.account_id
    WHERE a.assigned_agent IS NOT NULL
    GROUP BY a.assigned_agent
)
SELECT assigned_agent, CAST(accounts AS BIGINT) AS accounts, CAST(p AS DECIMAL(28,2)) AS payments_collected,
       CAST(s AS DECIMAL(28,2)) AS settlements_collected, CAST(p + s AS DECIMAL(28,2)) AS total_cash,
       round_even(CAST(cur AS DOUBLE) / CAST(book.total AS DOUBLE) * 100.0 * 100.0, 0) / 100.0 AS book_share_pct
FROM per, book
