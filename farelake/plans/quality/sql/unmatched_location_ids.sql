SELECT service, trip_end, locationid, count(*) AS trips, min(file_month) AS first_file_month,
       max(file_month) AS last_file_month
FROM (
    SELECT service, file_month, unnest(['pickup', 'dropoff']) AS trip_end,
           unnest([pulocationid, dolocationid]) AS locationid
    FROM {{ all_trips }}
)
ANTI JOIN taxi_zones USING (locationid)
GROUP BY ALL
