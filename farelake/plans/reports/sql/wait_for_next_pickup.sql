SELECT locationid, dropoff_hour, count(*) AS dropoffs, count(wait) AS followed,
       list(wait ORDER BY wait NULLS LAST)[(count(wait) + 1) // 2] AS median_wait_seconds
FROM (
    SELECT d.dolocationid AS locationid, hour(d.tpep_dropoff_datetime)::INT AS dropoff_hour,
           datediff('second', d.tpep_dropoff_datetime, p.tpep_pickup_datetime) AS wait
    FROM yellow_trips d
    ASOF LEFT JOIN yellow_trips p
        ON d.dolocationid = p.pulocationid AND d.tpep_dropoff_datetime < p.tpep_pickup_datetime
)
WHERE locationid IS NOT NULL AND dropoff_hour IS NOT NULL
GROUP BY ALL
