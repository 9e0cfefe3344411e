, per AS (SELECT account_id, sum(amount) AS paid FROM payments_clean GROUP BY account_id)
SELECT account_id, CAST(paid AS DECIMAL(28,2)) AS paid, 'R' || format('{:,.2f}', CAST(paid AS DOUBLE)) AS paid_text FROM per
