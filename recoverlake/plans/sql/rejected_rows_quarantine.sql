, acc_valid AS (
    SELECT *, original_balance > 0 AND isfinite(original_balance) AS ok FROM accounts_numbered
),
acc_first AS (
    SELECT account_id, min(_pos) AS first_pos FROM acc_valid WHERE ok GROUP BY account_id
),
acc_rej AS (
    SELECT 'accounts' AS table_name, a.account_id AS record_id, a.account_id,
           CASE WHEN NOT coalesce(a.ok, false) THEN 'bad_amount'
                WHEN a._pos <> f.first_pos THEN 'duplicate_key' END AS reason
    FROM acc_valid a LEFT JOIN acc_first f ON a.account_id IS NOT DISTINCT FROM f.account_id
),
child AS (
    SELECT 'collection_activities' AS table_name, activity_id AS record_id, account_id, CAST(NULL AS BOOLEAN) AS ok FROM collection_activities
    UNION ALL SELECT 'ptps', ptp_id, account_id, coalesce(promised_amount > 0 AND isfinite(promised_amount), false) FROM ptps
    UNION ALL SELECT 'payments', payment_id, account_id, coalesce(amount > 0 AND isfinite(amount), false) FROM payments
    UNION ALL SELECT 'settlements', settlement_id, account_id, coalesce(settled_amount > 0 AND isfinite(settled_amount), false) FROM settlements
),
child_rej AS (
    SELECT table_name, record_id, account_id,
           CASE WHEN NOT EXISTS (SELECT 1 FROM accounts_clean k WHERE k.account_id IS NOT DISTINCT FROM c.account_id) THEN 'orphan'
                WHEN ok = false THEN 'bad_amount' END AS reason
    FROM child c
)
SELECT table_name, record_id, account_id, reason FROM acc_rej WHERE reason IS NOT NULL
UNION ALL
SELECT table_name, record_id, account_id, reason FROM child_rej WHERE reason IS NOT NULL
