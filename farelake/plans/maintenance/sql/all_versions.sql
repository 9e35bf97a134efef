SELECT * FROM yellow_trips UNION ALL BY NAME SELECT * FROM yellow_reissues
