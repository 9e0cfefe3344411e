, sent AS (
    SELECT * REPLACE (TRY_CAST(CASE WHEN isfinite(original_balance) THEN original_balance END AS DECIMAL(18,2)) AS original_balance,
                      TRY_CAST(CASE WHEN isfinite(current_balance) THEN current_balance END AS DECIMAL(18,2)) AS current_balance)
    FROM accounts_numbered WHERE original_balance > 0 AND isfinite(original_balance) AND account_id IS NOT NULL
),
compared AS (
    SELECT *, row(debtor_id, original_creditor, original_balance, current_balance, placement_date, days_overdue,
                  debt_age_bucket, status, assigned_agent) AS v
    FROM sent
),
versions AS (
    SELECT * FROM (SELECT *, lag(v) OVER w AS before, row_number() OVER w AS place FROM compared WINDOW w AS (PARTITION BY account_id ORDER BY _pos))
    WHERE place = 1 OR v IS DISTINCT FROM before
)
SELECT account_id, CAST(row_number() OVER w AS INTEGER) AS version, original_balance, current_balance, status, assigned_agent,
       current_balance - lag(current_balance) OVER w AS balance_change, lead(_pos) OVER w IS NULL AS is_latest
FROM versions WINDOW w AS (PARTITION BY account_id ORDER BY _pos)
