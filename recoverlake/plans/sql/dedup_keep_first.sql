SELECT account_id, debtor_id, original_creditor, original_balance, current_balance, placement_date, days_overdue,
       debt_age_bucket, status, assigned_agent
FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY _pos) AS rn FROM accounts_numbered) WHERE rn = 1
