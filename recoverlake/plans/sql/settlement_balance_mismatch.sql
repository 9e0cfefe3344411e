SELECT s.settlement_id, s.account_id, s.original_balance AS settlement_balance, a.original_balance AS account_balance,
       CAST(s.original_balance - a.original_balance AS DECIMAL(18,2)) AS difference
FROM settlements_clean s JOIN accounts_clean a ON a.account_id IS NOT DISTINCT FROM s.account_id
WHERE s.original_balance IS DISTINCT FROM a.original_balance
