-- The trips of all services with their times under one name, and the total rounded to cents.
SELECT *, total_amount::TEXT::DECIMAL(38, 2) AS rounded_total
FROM (
    SELECT 'yellow' AS service,
           * RENAME (tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime)
    FROM yellow_trips
    UNION ALL BY NAME
    SELECT 'green' AS service,
           * RENAME (lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime)
    FROM green_trips
    UNION ALL BY NAME
    SELECT 'fhv' AS service, * FROM fhv_trips
)
