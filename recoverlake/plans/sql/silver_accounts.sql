SELECT account_id, debtor_id, original_creditor, original_balance, current_balance, placement_date,
       days_overdue, debt_age_bucket, status, assigned_agent, recovery_pct
FROM accounts_clean
