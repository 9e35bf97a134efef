SELECT service, trip_type, ehail_fee, count(*) AS trips FROM {{ staged_trips }} GROUP BY ALL
