, per AS (
    SELECT agent_id, count(*) AS attempts,
           count(*) FILTER (WHERE outcome IN ('promise_to_pay', 'dispute', 'refused_to_pay', 'payment_made', 'call_back_requested')) AS contacts,
           count(*) FILTER (WHERE outcome = 'promise_to_pay') AS promises
    FROM activities_clean WHERE agent_id IS NOT NULL AND outcome IS NOT NULL GROUP BY agent_id
)
SELECT agent_id, CAST(attempts AS BIGINT) AS attempts, CAST(contacts AS BIGINT) AS contacts,
       CAST(promises AS BIGINT) AS promises,
       round_even(contacts / attempts * 100.0 * 100.0, 0) / 100.0 AS rpc_pct
FROM per
