SELECT dropoff_zone AS zone, count(*) AS total
FROM {{ zoned_yellow_trips }}
WHERE pickup_zone ILIKE 'central park' AND pickup_datetime::DATE = '2021-01-14'
GROUP BY ALL
