, counts AS (
    SELECT 'accounts' AS table_name, (SELECT count(*) FROM accounts_clean) AS c, (SELECT count(*) FROM accounts) AS n
    UNION ALL SELECT 'collection_activities', (SELECT count(*) FROM activities_clean), (SELECT count(*) FROM collection_activities)
    UNION ALL SELECT 'ptps', (SELECT count(*) FROM ptps_clean), (SELECT count(*) FROM ptps)
    UNION ALL SELECT 'payments', (SELECT count(*) FROM payments_clean), (SELECT count(*) FROM payments)
    UNION ALL SELECT 'settlements', (SELECT count(*) FROM settlements_clean), (SELECT count(*) FROM settlements)
)
SELECT table_name, CAST(c AS BIGINT) AS clean_rows, CAST(n - c AS BIGINT) AS rejected_rows FROM counts
