, ranked AS (
    SELECT p.payment_id, p.account_id, p.amount, p.payment_date, t.activity_id, lower(trim(t.channel)) AS channel,
           t.agent_id, t.activity_date,
           row_number() OVER (PARTITION BY p.rowid_ ORDER BY t.activity_date DESC, t.logged_ts DESC, t.activity_id DESC) AS rn
    FROM (SELECT *, row_number() OVER () AS rowid_ FROM payments_clean WHERE payment_date IS NOT NULL) p
    LEFT JOIN activities_clean t ON t.account_id = p.account_id AND t.activity_date <= p.payment_date
)
SELECT payment_id, account_id, amount, activity_id, channel, agent_id,
       CAST(payment_date - activity_date AS INTEGER) AS days_before
FROM ranked WHERE rn = 1
