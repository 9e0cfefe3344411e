, b AS (SELECT DISTINCT ON (ptp_id) * FROM ptps_clean WHERE status = 'broken' AND promised_date IS NOT NULL),
listed AS (
    SELECT * FROM b WHERE NOT EXISTS (
        SELECT 1 FROM activities_clean t WHERE t.account_id = b.account_id
          AND t.activity_date >= b.promised_date + 1 AND t.activity_date <= b.promised_date + 7)
)
SELECT l.ptp_id, l.account_id, l.promised_date, l.promised_amount, a.assigned_agent
FROM listed l LEFT JOIN accounts_clean a ON a.account_id IS NOT DISTINCT FROM l.account_id
