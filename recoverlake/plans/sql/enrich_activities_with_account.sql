SELECT t.activity_id, t.account_id, t.agent_id, a.assigned_agent, a.original_balance, a.current_balance,
       coalesce(t.agent_id = a.assigned_agent, false) AS same_agent
FROM activities_clean t LEFT JOIN accounts_clean a ON a.account_id IS NOT DISTINCT FROM t.account_id
