SELECT count(*) AS trips
FROM {{ fhv_partitioned_clustered }}
WHERE year(pickup_date) = 2019 AND quarter(pickup_date) = 1 AND dispatching_base_num IN ('B00987', 'B02060', 'B02279')
