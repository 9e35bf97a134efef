WITH verdicts AS (
    SELECT service,
           count(*) OVER (PARTITION BY service, tripid) > 1 AS tripid_unique,
           vendorid IS NULL AS vendorid_not_null,
           pickup_datetime IS NULL AS pickup_not_null,
           payment_type NOT BETWEEN 1 AND 6 AS payment_type_accepted,
           pickup_locationid IS NOT NULL AND p.locationid IS NULL AS pickup_zone_known,
           dropoff_locationid IS NOT NULL AND d.locationid IS NULL AS dropoff_zone_known,
           dropoff_datetime < pickup_datetime AS dropoff_not_before_pickup,
           tripid
    FROM {{ staged_trips }}
    LEFT JOIN taxi_zones p ON p.locationid = pickup_locationid
    LEFT JOIN taxi_zones d ON d.locationid = dropoff_locationid
), of_all_services AS (
    SELECT * FROM (VALUES ('yellow'), ('green')) services(service) LEFT JOIN verdicts USING (service)
)
SELECT service, test_name, count(tripid) AS rows_checked, count(*) FILTER (fails) AS failures, failures = 0 AS passed
FROM of_all_services UNPIVOT INCLUDE NULLS (fails FOR test_name IN (COLUMNS(* EXCLUDE (service, tripid))))
GROUP BY service, test_name
