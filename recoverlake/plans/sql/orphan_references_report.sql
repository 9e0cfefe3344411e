, refs AS (
    SELECT 'collection_activities' AS table_name, account_id, activity_date AS d FROM collection_activities
    UNION ALL SELECT 'ptps', account_id, created_date FROM ptps
    UNION ALL SELECT 'payments', account_id, payment_date FROM payments
    UNION ALL SELECT 'settlements', account_id, settlement_date FROM settlements
)
SELECT table_name, account_id, CAST(count(*) AS BIGINT) AS rows, min(d) AS first_seen
FROM refs r
WHERE NOT EXISTS (SELECT 1 FROM accounts_clean k WHERE k.account_id IS NOT DISTINCT FROM r.account_id)
GROUP BY table_name, account_id
