SELECT account_id, assigned_agent AS agent, original_balance AS balance_at_placement, current_balance AS balance_now
FROM accounts_clean
