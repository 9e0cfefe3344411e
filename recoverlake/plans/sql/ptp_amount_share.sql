SELECT p.ptp_id, p.account_id, p.promised_amount,
       CASE WHEN a.current_balance < 100 THEN CAST(100 AS DECIMAL(18,2)) ELSE a.current_balance END AS base,
       round_even(CAST(p.promised_amount AS DOUBLE)
                  / CAST(CASE WHEN a.current_balance < 100 THEN 100 ELSE a.current_balance END AS DOUBLE) * 10000.0, 0) / 10000.0 AS share
FROM ptps_clean p LEFT JOIN accounts_clean a ON a.account_id IS NOT DISTINCT FROM p.account_id
