SELECT pickup_zone, dropoff_zone, route, count(*) AS trips,
       sum(rounded_total)::DOUBLE / count(rounded_total) AS average_total_amt
FROM {{ zoned_yellow_trips }}
GROUP BY ALL
