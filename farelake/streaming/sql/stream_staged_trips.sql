SELECT if(datediff('month', file_month, pickup_datetime) = 0, 'trips', 'strays') AS destination, *
FROM {{ staged_trips }}
