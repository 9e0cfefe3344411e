accounts_numbered AS (
    SELECT *, row_number() OVER () AS _pos FROM accounts
),
accounts_first AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY _pos) AS _rn
        FROM accounts_numbered
        WHERE original_balance > 0 AND isfinite(original_balance)
    ) WHERE _rn = 1
),
accounts_clean AS (
    SELECT account_id, debtor_id, original_creditor,
           TRY_CAST(original_balance AS DECIMAL(18,2)) AS original_balance,
           TRY_CAST(current_balance AS DECIMAL(18,2)) AS current_balance,
           placement_date, days_overdue, debt_age_bucket, status, assigned_agent,
           round_even((original_balance - CASE WHEN isfinite(current_balance) THEN current_balance END)
                      / original_balance * 10000.0, 0) / 10000.0 AS recovery_pct
    FROM accounts_first
),
activities_clean AS (
    SELECT a.* FROM collection_activities a
    WHERE EXISTS (SELECT 1 FROM accounts_clean k WHERE k.account_id IS NOT DISTINCT FROM a.account_id)
),
ptps_clean AS (
    SELECT ptp_id, account_id, created_date, promised_date,
           TRY_CAST(promised_amount AS DECIMAL(18,2)) AS promised_amount, status
    FROM ptps p
    WHERE promised_amount > 0 AND isfinite(promised_amount)
      AND EXISTS (SELECT 1 FROM accounts_clean k WHERE k.account_id IS NOT DISTINCT FROM p.account_id)
),
payments_clean AS (
    SELECT payment_id, account_id, payment_date, TRY_CAST(amount AS DECIMAL(18,2)) AS amount,
           payment_method, received_ts
    FROM payments p
    WHERE amount > 0 AND isfinite(amount)
      AND EXISTS (SELECT 1 FROM accounts_clean k WHERE k.account_id IS NOT DISTINCT FROM p.account_id)
),
settlements_clean AS (
    SELECT settlement_id, account_id, TRY_CAST(original_balance AS DECIMAL(18,2)) AS original_balance,
           TRY_CAST(settled_amount AS DECIMAL(18,2)) AS settled_amount,
           discount_pct,
           settlement_date, approved_by
    FROM settlements s
    WHERE settled_amount > 0 AND isfinite(settled_amount)
      AND EXISTS (SELECT 1 FROM accounts_clean k WHERE k.account_id IS NOT DISTINCT FROM s.account_id)
)
