SELECT 'collection_activities' AS table_name, CAST(count(*) AS BIGINT) AS clean_rows FROM activities_clean
UNION ALL SELECT 'ptps', count(*) FROM ptps_clean
UNION ALL SELECT 'payments', count(*) FROM payments_clean
UNION ALL SELECT 'settlements', count(*) FROM settlements_clean
