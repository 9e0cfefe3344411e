, acct AS (
    SELECT account_id, strftime(placement_date, '%Y-%m') AS cohort,
           year(placement_date) * 12 + month(placement_date) - 1 AS cm, original_balance
    FROM accounts_clean WHERE placement_date IS NOT NULL
),
placed AS (SELECT cohort, sum(original_balance) AS placed FROM acct GROUP BY cohort),
cash AS (
    SELECT account_id, payment_date AS d, amount AS v FROM payments_clean WHERE payment_date IS NOT NULL
    UNION ALL SELECT account_id, settlement_date, settled_amount FROM settlements_clean WHERE settlement_date IS NOT NULL
),
by_age AS (
    SELECT a.cohort, CAST(year(c.d) * 12 + month(c.d) - 1 - a.cm AS INTEGER) AS age, sum(c.v) AS cash
    FROM cash c JOIN acct a ON a.account_id IS NOT DISTINCT FROM c.account_id GROUP BY 1, 2
),
bounds AS (SELECT cohort, least(0, min(age)) AS lo, greatest(0, max(age)) AS hi FROM by_age GROUP BY cohort),
grid AS (
    SELECT p.cohort, p.placed, CAST(unnest(range(coalesce(b.lo, 0), coalesce(b.hi, 0) + 1)) AS INTEGER) AS age
    FROM placed p LEFT JOIN bounds b ON b.cohort = p.cohort
),
g AS (
    SELECT grid.cohort, grid.age, grid.placed, coalesce(by_age.cash, 0) AS cash
    FROM grid LEFT JOIN by_age ON by_age.cohort = grid.cohort AND by_age.age = grid.age
)
SELECT cohort, age, CAST(cash AS DECIMAL(28,2)) AS cash,
       CAST(sum(cash) OVER (PARTITION BY cohort ORDER BY age) AS DECIMAL(28,2)) AS cumulative_cash,
       round_even(CAST(sum(cash) OVER (PARTITION BY cohort ORDER BY age) AS DOUBLE) / CAST(placed AS DOUBLE) * 100.0 * 100.0, 0) / 100.0 AS liquidation_pct
FROM g
