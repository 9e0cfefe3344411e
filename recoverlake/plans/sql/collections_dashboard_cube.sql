, deb AS (SELECT DISTINCT ON (debtor_id) debtor_id, region FROM debtors),
facts AS (
    SELECT account_id, placement_date AS day, original_balance AS placed, 0 AS contacts, 0 AS promises, 0 AS kept, 0 AS cash FROM accounts_clean
    UNION ALL SELECT account_id, activity_date, 0, 1, 0, 0, 0 FROM activities_clean
    UNION ALL SELECT account_id, created_date, 0, 0, 1, CASE WHEN status = 'kept' THEN 1 ELSE 0 END, 0 FROM ptps_clean
    UNION ALL SELECT account_id, payment_date, 0, 0, 0, 0, amount FROM payments_clean
    UNION ALL SELECT account_id, settlement_date, 0, 0, 0, 0, settled_amount FROM settlements_clean
),
labelled AS (
    SELECT f.*, strftime(f.day, '%Y-%m') AS month, nullif(lower(trim(d.region)), '') AS region, a.debt_age_bucket
    FROM facts f
    JOIN accounts_clean a ON a.account_id IS NOT DISTINCT FROM f.account_id
    LEFT JOIN deb d ON d.debtor_id = a.debtor_id
)
SELECT grouping(month) = 0 AS by_month, grouping(region) = 0 AS by_region, grouping(debt_age_bucket) = 0 AS by_bucket,
       month, region, debt_age_bucket,
       CAST(coalesce(sum(placed), 0) AS DECIMAL(28,2)) AS placed, CAST(sum(contacts) AS BIGINT) AS contacts,
       CAST(sum(promises) AS BIGINT) AS promises, CAST(sum(kept) AS BIGINT) AS kept, CAST(sum(cash) AS DECIMAL(28,2)) AS cash
FROM labelled
GROUP BY CUBE (month, region, debt_age_bucket)
