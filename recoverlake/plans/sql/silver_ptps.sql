SELECT * FROM ptps_clean
