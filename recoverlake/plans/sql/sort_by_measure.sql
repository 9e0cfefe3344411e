, b AS (
    SELECT assigned_agent, CAST(count(account_id) AS BIGINT) AS accounts_managed,
           CAST(coalesce(sum(original_balance - current_balance), 0) AS DECIMAL(28,2)) AS total_recovered
    FROM accounts_clean WHERE assigned_agent IS NOT NULL GROUP BY assigned_agent
)
SELECT CAST(row_number() OVER (ORDER BY total_recovered DESC, assigned_agent) AS INTEGER) AS position, * FROM b
