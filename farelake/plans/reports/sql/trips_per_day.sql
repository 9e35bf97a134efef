SELECT pickup_datetime::DATE AS pickup_date, count(*) AS trips FROM {{ all_trips }} GROUP BY ALL
