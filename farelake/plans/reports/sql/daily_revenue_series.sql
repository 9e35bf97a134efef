SELECT service, pickup_datetime::DATE::TIMESTAMP AS day, sum(rounded_total) AS revenue FROM {{ cab_trips }} GROUP BY ALL
