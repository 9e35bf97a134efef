SELECT ['zone', 'borough', NULL, 'total'][grouping(borough, zone) + 1] AS grain, borough, zone, count(*) AS trips,
       sum(rounded_total) AS total_amount
FROM {{ cab_trips }} JOIN taxi_zones ON locationid = pulocationid
GROUP BY ROLLUP (borough, zone)
