SELECT * FROM payments WHERE amount > 0 AND isfinite(amount)
