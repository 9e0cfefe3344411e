, d AS (SELECT DISTINCT ON (activity_id) * FROM activities_clean WHERE account_id IS NOT NULL),
per AS (SELECT account_id, count(*) AS attempts, count(DISTINCT agent_id) AS agents FROM d GROUP BY account_id)
SELECT CAST(row_number() OVER (ORDER BY attempts DESC, account_id) AS INTEGER) AS position, account_id,
       CAST(attempts AS BIGINT) AS attempts, CAST(agents AS BIGINT) AS agents,
       round_even(attempts / (SELECT count(*) FROM d) * 100.0 * 100.0, 0) / 100.0 AS share_pct
FROM per ORDER BY attempts DESC, account_id LIMIT 20
