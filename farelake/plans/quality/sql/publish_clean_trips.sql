WITH staged AS (
    SELECT * EXCLUDE (file_month) FROM {{ staged_trips }}
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY staged) AS copy,
           bool_or(total_amount < 0) OVER (PARTITION BY service, vendorid, pickup_datetime, dropoff_datetime,
                                           pickup_locationid, dropoff_locationid, abs(total_amount)) AS reversed
    FROM staged
)
SELECT * EXCLUDE (copy, reversed),
       CASE WHEN copy > 1 THEN 'copy'
            WHEN total_amount < 0 THEN 'refund'
            WHEN reversed THEN 'refunded'
            WHEN (dropoff_datetime >= pickup_datetime
                  AND pickup_datetime::DATE BETWEEN '2019-01-01' AND '2021-07-31') IS NOT TRUE THEN 'bad_time'
            WHEN (pickup_locationid IN (SELECT locationid FROM taxi_zones)
                  AND dropoff_locationid IN (SELECT locationid FROM taxi_zones)) IS NOT TRUE THEN 'unknown_zone'
       END AS reason
FROM numbered
