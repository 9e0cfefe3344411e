, checks AS (
    SELECT 'debtors' AS t, 'debtor_id' AS c, 'null' AS p, count(*) FILTER (WHERE debtor_id IS NULL) AS n FROM debtors
    UNION ALL SELECT 'debtors', 'region', 'null', count(*) FILTER (WHERE region IS NULL) FROM debtors
    UNION ALL SELECT 'debtors', 'age_band', 'null', count(*) FILTER (WHERE age_band IS NULL) FROM debtors
    UNION ALL SELECT 'debtors', 'employment_status', 'null', count(*) FILTER (WHERE employment_status IS NULL) FROM debtors
    UNION ALL SELECT 'accounts', 'account_id', 'null', count(*) FILTER (WHERE account_id IS NULL) FROM accounts
    UNION ALL SELECT 'accounts', 'debtor_id', 'null', count(*) FILTER (WHERE debtor_id IS NULL) FROM accounts
    UNION ALL SELECT 'accounts', 'original_creditor', 'null', count(*) FILTER (WHERE original_creditor IS NULL) FROM accounts
    UNION ALL SELECT 'accounts', 'original_balance', 'null', count(*) FILTER (WHERE original_balance IS NULL OR NOT isfinite(original_balance)) FROM accounts
    UNION ALL SELECT 'accounts', 'original_balance', 'not_positive', count(*) FILTER (WHERE original_balance <= 0) FROM accounts
    UNION ALL SELECT 'accounts', 'current_balance', 'null', count(*) FILTER (WHERE current_balance IS NULL OR NOT isfinite(current_balance)) FROM accounts
    UNION ALL SELECT 'accounts', 'placement_date', 'null', count(*) FILTER (WHERE placement_date IS NULL) FROM accounts
    UNION ALL SELECT 'accounts', 'days_overdue', 'null', count(*) FILTER (WHERE days_overdue IS NULL) FROM accounts
    UNION ALL SELECT 'accounts', 'debt_age_bucket', 'null', count(*) FILTER (WHERE debt_age_bucket IS NULL) FROM accounts
    UNION ALL SELECT 'accounts', 'debt_age_bucket', 'unknown_value', count(*) FILTER (WHERE debt_age_bucket NOT IN ('0-30', '31-60', '61-90', '91-180', '181-365', '365+')) FROM accounts
    UNION ALL SELECT 'accounts', 'status', 'null', count(*) FILTER (WHERE status IS NULL) FROM accounts
    UNION ALL SELECT 'accounts', 'assigned_agent', 'null', count(*) FILTER (WHERE assigned_agent IS NULL) FROM accounts
    UNION ALL SELECT 'collection_activities', 'activity_id', 'null', count(*) FILTER (WHERE activity_id IS NULL) FROM collection_activities
    UNION ALL SELECT 'collection_activities', 'account_id', 'null', count(*) FILTER (WHERE account_id IS NULL) FROM collection_activities
    UNION ALL SELECT 'collection_activities', 'agent_id', 'null', count(*) FILTER (WHERE agent_id IS NULL) FROM collection_activities
    UNION ALL SELECT 'collection_activities', 'activity_date', 'null', count(*) FILTER (WHERE activity_date IS NULL) FROM collection_activities
    UNION ALL SELECT 'collection_activities', 'channel', 'null', count(*) FILTER (WHERE channel IS NULL) FROM collection_activities
    UNION ALL SELECT 'collection_activities', 'channel', 'unknown_value', count(*) FILTER (WHERE channel NOT IN ('call', 'sms', 'email', 'whatsapp')) FROM collection_activities
    UNION ALL SELECT 'collection_activities', 'outcome', 'null', count(*) FILTER (WHERE outcome IS NULL) FROM collection_activities
    UNION ALL SELECT 'collection_activities', 'outcome', 'unknown_value', count(*) FILTER (WHERE outcome NOT IN ('no_answer', 'promise_to_pay', 'dispute', 'refused_to_pay', 'wrong_number', 'payment_made', 'call_back_requested', 'voicemail')) FROM collection_activities
    UNION ALL SELECT 'collection_activities', 'logged_ts', 'null', count(*) FILTER (WHERE logged_ts IS NULL) FROM collection_activities
    UNION ALL SELECT 'collection_activities', 'notes', 'null', count(*) FILTER (WHERE notes IS NULL) FROM collection_activities
    UNION ALL SELECT 'ptps', 'ptp_id', 'null', count(*) FILTER (WHERE ptp_id IS NULL) FROM ptps
    UNION ALL SELECT 'ptps', 'account_id', 'null', count(*) FILTER (WHERE account_id IS NULL) FROM ptps
    UNION ALL SELECT 'ptps', 'created_date', 'null', count(*) FILTER (WHERE created_date IS NULL) FROM ptps
    UNION ALL SELECT 'ptps', 'promised_date', 'null', count(*) FILTER (WHERE promised_date IS NULL) FROM ptps
    UNION ALL SELECT 'ptps', 'promised_amount', 'null', count(*) FILTER (WHERE promised_amount IS NULL OR NOT isfinite(promised_amount)) FROM ptps
    UNION ALL SELECT 'ptps', 'promised_amount', 'not_positive', count(*) FILTER (WHERE promised_amount <= 0) FROM ptps
    UNION ALL SELECT 'ptps', 'status', 'null', count(*) FILTER (WHERE status IS NULL) FROM ptps
    UNION ALL SELECT 'ptps', 'status', 'unknown_value', count(*) FILTER (WHERE status NOT IN ('kept', 'broken', 'pending')) FROM ptps
    UNION ALL SELECT 'payments', 'payment_id', 'null', count(*) FILTER (WHERE payment_id IS NULL) FROM payments
    UNION ALL SELECT 'payments', 'account_id', 'null', count(*) FILTER (WHERE account_id IS NULL) FROM payments
    UNION ALL SELECT 'payments', 'payment_date', 'null', count(*) FILTER (WHERE payment_date IS NULL) FROM payments
    UNION ALL SELECT 'payments', 'amount', 'null', count(*) FILTER (WHERE amount IS NULL OR NOT isfinite(amount)) FROM payments
    UNION ALL SELECT 'payments', 'amount', 'not_positive', count(*) FILTER (WHERE amount <= 0) FROM payments
    UNION ALL SELECT 'payments', 'payment_method', 'null', count(*) FILTER (WHERE payment_method IS NULL) FROM payments
    UNION ALL SELECT 'payments', 'received_ts', 'null', count(*) FILTER (WHERE received_ts IS NULL) FROM payments
    UNION ALL SELECT 'settlements', 'settlement_id', 'null', count(*) FILTER (WHERE settlement_id IS NULL) FROM settlements
    UNION ALL SELECT 'settlements', 'account_id', 'null', count(*) FILTER (WHERE account_id IS NULL) FROM settlements
    UNION ALL SELECT 'settlements', 'original_balance', 'null', count(*) FILTER (WHERE original_balance IS NULL OR NOT isfinite(original_balance)) FROM settlements
    UNION ALL SELECT 'settlements', 'original_balance', 'not_positive', count(*) FILTER (WHERE original_balance <= 0) FROM settlements
    UNION ALL SELECT 'settlements', 'settled_amount', 'null', count(*) FILTER (WHERE settled_amount IS NULL OR NOT isfinite(settled_amount)) FROM settlements
    UNION ALL SELECT 'settlements', 'settled_amount', 'not_positive', count(*) FILTER (WHERE settled_amount <= 0) FROM settlements
    UNION ALL SELECT 'settlements', 'discount_pct', 'null', count(*) FILTER (WHERE discount_pct IS NULL OR NOT isfinite(discount_pct)) FROM settlements
    UNION ALL SELECT 'settlements', 'settlement_date', 'null', count(*) FILTER (WHERE settlement_date IS NULL) FROM settlements
    UNION ALL SELECT 'settlements', 'approved_by', 'null', count(*) FILTER (WHERE approved_by IS NULL) FROM settlements
)
SELECT t AS table_name, c AS column_name, p AS problem, CAST(n AS BIGINT) AS rows FROM checks WHERE n > 0
