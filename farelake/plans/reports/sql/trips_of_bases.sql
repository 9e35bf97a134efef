SELECT * FROM fhv_trips WHERE dispatching_base_num IN ('B00987', 'B02060', 'B02279')
