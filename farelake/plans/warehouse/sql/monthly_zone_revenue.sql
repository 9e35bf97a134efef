SELECT service, pulocationid AS pickup_locationid, date_trunc('month', pickup_datetime)::DATE AS revenue_month,
       coalesce(zone, 'Unknown') AS pickup_zone, count(*) AS trips,
       sum(fare_amount::TEXT::DECIMAL(38, 2)) AS fare_amount,
       sum(tip_amount::TEXT::DECIMAL(38, 2)) AS tip_amount,
       sum(tolls_amount::TEXT::DECIMAL(38, 2)) AS tolls_amount,
       sum(rounded_total) AS total_amount,
       avg(passenger_count) AS avg_passenger_count, avg(trip_distance) AS avg_trip_distance
FROM {{ cab_trips }} JOIN taxi_zones ON locationid = pulocationid
GROUP BY ALL
