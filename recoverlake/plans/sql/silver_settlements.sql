SELECT * FROM settlements_clean
