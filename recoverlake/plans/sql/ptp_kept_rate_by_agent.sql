, per AS (
    SELECT a.assigned_agent, count(*) FILTER (WHERE p.status = 'kept') AS kept,
           count(*) FILTER (WHERE p.status = 'broken') AS broken
    FROM ptps_clean p JOIN accounts_clean a ON a.account_id IS NOT DISTINCT FROM p.account_id
    WHERE a.assigned_agent IS NOT NULL GROUP BY a.assigned_agent
)
SELECT assigned_agent, CAST(kept AS BIGINT) AS kept, CAST(broken AS BIGINT) AS broken,
       CASE WHEN kept + broken > 0 THEN round_even(kept / (kept + broken) * 100.0 * 100.0, 0) / 100.0 END AS kept_rate
FROM per
