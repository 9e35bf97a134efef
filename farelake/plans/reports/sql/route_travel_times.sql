SELECT service, pulocationid, dolocationid, trips, sorted[ceil(trips / 2)::INT] AS median_seconds,
       sorted[ceil(9 * trips / 10)::INT] AS p90_seconds
FROM (
    SELECT service, pulocationid, dolocationid, count(*) AS trips,
           list_sort(list(datediff('second', pickup_datetime, dropoff_datetime))) AS sorted
    FROM {{ listed_trips }}
    WHERE dropoff_datetime > pickup_datetime
    GROUP BY ALL
)
