, d AS (SELECT DISTINCT ON (activity_id) * FROM collection_activities WHERE agent_id IS NOT NULL)
SELECT agent_id, date_trunc('hour', logged_ts AT TIME ZONE 'UTC') AS hour_start, CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE outcome = 'promise_to_pay') AS BIGINT) AS promises
FROM d GROUP BY 1, 2
