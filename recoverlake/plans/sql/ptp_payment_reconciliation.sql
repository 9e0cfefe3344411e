, p AS (SELECT *, row_number() OVER () AS rowid_ FROM ptps_clean WHERE created_date IS NOT NULL AND promised_date IS NOT NULL),
paid AS (
    SELECT p.rowid_, coalesce(sum(y.amount), 0) AS v
    FROM p LEFT JOIN payments_clean y ON y.account_id IS NOT DISTINCT FROM p.account_id
     AND y.payment_date >= p.created_date AND y.payment_date <= p.promised_date
    GROUP BY p.rowid_
)
SELECT p.ptp_id, p.account_id, p.status, CAST(paid.v AS DECIMAL(28,2)) AS paid_in_window,
       paid.v >= p.promised_amount AS honoured, p.promised_date <= DATE '2026-06-01' AS due,
       coalesce(p.promised_date <= DATE '2026-06-01' AND ((paid.v >= p.promised_amount AND p.status = 'kept')
                OR (paid.v < p.promised_amount AND p.status = 'broken')), false) AS agrees
FROM p JOIN paid ON paid.rowid_ = p.rowid_
