, d AS (SELECT DISTINCT ON (activity_id) * FROM activities_clean WHERE account_id IS NOT NULL),
daily AS (SELECT account_id, activity_date, count(*) AS n FROM d GROUP BY 1, 2),
w AS (
    SELECT x.account_id, x.activity_date AS window_start, sum(y.n) AS window_count
    FROM daily x JOIN daily y ON y.account_id = x.account_id
     AND y.activity_date >= x.activity_date AND y.activity_date <= x.activity_date + 6
    GROUP BY 1, 2
)
SELECT account_id, window_start, CAST(window_count AS BIGINT) AS window_count FROM w WHERE window_count > 3
