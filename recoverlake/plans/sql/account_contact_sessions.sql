, d AS (SELECT DISTINCT ON (activity_id) * FROM activities_clean WHERE account_id IS NOT NULL),
days AS (SELECT DISTINCT account_id, activity_date FROM d),
marked AS (
    SELECT account_id, activity_date,
           CASE WHEN lag(activity_date) OVER (PARTITION BY account_id ORDER BY activity_date) IS NULL
                  OR activity_date - lag(activity_date) OVER (PARTITION BY account_id ORDER BY activity_date) > 2
                THEN 1 ELSE 0 END AS new_s
    FROM days
),
sid AS (SELECT account_id, activity_date, sum(new_s) OVER (PARTITION BY account_id ORDER BY activity_date) AS s FROM marked)
SELECT d.account_id, min(d.activity_date) AS session_start, max(d.activity_date) AS session_end,
       CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(DISTINCT nullif(lower(trim(d.channel)), '')) AS BIGINT) AS channels,
       bool_or(coalesce(d.outcome = 'promise_to_pay', false)) AS promised
FROM d JOIN sid ON sid.account_id = d.account_id AND sid.activity_date = d.activity_date
GROUP BY d.account_id, sid.s
