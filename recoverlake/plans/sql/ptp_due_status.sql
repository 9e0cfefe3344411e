, d AS (
    SELECT ptp_id, status, CASE WHEN promised_date > DATE '2026-06-01' THEN 'pending'
                                WHEN promised_date IS NOT NULL THEN 'resolved' END AS due_status
    FROM ptps_clean
)
SELECT ptp_id, due_status,
       coalesce((due_status = 'pending' AND status = 'pending') OR (due_status = 'resolved' AND status IN ('kept', 'broken')), false) AS consistent
FROM d
