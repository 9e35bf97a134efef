SELECT * FROM fhv_trips WHERE year(pickup_datetime) = 2019 AND quarter(pickup_datetime) = 1
