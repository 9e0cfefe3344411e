SELECT account_id FROM accounts_clean
