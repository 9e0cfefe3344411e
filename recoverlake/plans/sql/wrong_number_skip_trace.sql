, d AS (SELECT DISTINCT ON (activity_id) * FROM activities_clean WHERE account_id IS NOT NULL AND outcome IS NOT NULL),
per AS (
    SELECT account_id, count(*) FILTER (WHERE outcome = 'wrong_number') AS wrong_numbers, count(*) AS attempts,
           max(activity_date) FILTER (WHERE outcome = 'wrong_number') AS last_wrong_date
    FROM d GROUP BY account_id
)
SELECT p.account_id, CAST(p.wrong_numbers AS BIGINT) AS wrong_numbers, CAST(p.attempts AS BIGINT) AS attempts,
       p.last_wrong_date,
       EXISTS (SELECT 1 FROM d WHERE d.account_id = p.account_id AND d.activity_date > p.last_wrong_date
               AND d.outcome IN ('promise_to_pay', 'payment_made', 'dispute', 'refused_to_pay', 'call_back_requested')) AS later_contact
FROM per p WHERE p.wrong_numbers >= 3
