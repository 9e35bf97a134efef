SELECT service, pulocationid AS pickup_locationid, count(*) AS trips FROM {{ all_trips }} GROUP BY ALL
