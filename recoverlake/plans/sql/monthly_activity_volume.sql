SELECT strftime(activity_date, '%Y-%m') AS month, nullif(lower(trim(channel)), '') AS channel,
       CAST(count(*) AS BIGINT) AS attempts, CAST(count(DISTINCT account_id) AS BIGINT) AS accounts,
       CAST(count(*) FILTER (WHERE outcome = 'promise_to_pay') AS BIGINT) AS promises
FROM activities_clean GROUP BY 1, 2
