SELECT agent_id, activity_date, CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(DISTINCT account_id) + max(CASE WHEN account_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS accounts,
       CAST(count(*) FILTER (WHERE outcome = 'promise_to_pay') AS BIGINT) AS promises
FROM activities_clean WHERE agent_id IS NOT NULL GROUP BY agent_id, activity_date
