SELECT * FROM ptps_clean WHERE status IN ('kept', 'broken')
