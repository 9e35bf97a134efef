SELECT pickup_zone, dropoff_zone, sum(rounded_total)::DOUBLE / count(rounded_total) AS average_total_amt
FROM {{ zoned_yellow_trips }}
GROUP BY ALL
