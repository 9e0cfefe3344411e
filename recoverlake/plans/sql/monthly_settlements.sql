SELECT strftime(settlement_date, '%Y-%m') AS month,
       CAST(coalesce(sum(settled_amount), 0) AS DECIMAL(28,2)) AS settlements_collected
FROM settlements_clean GROUP BY 1
