SELECT account_id, recovery_pct FROM accounts_clean
