SELECT borough, count(*) AS trips FROM {{ all_trips }} JOIN taxi_zones ON locationid = pulocationid GROUP BY ALL
