SELECT *, trips / sum(trips) OVER (PARTITION BY pickup_month, borough) AS share
FROM (
    SELECT date_trunc('month', pickup_datetime)::DATE AS pickup_month, coalesce(borough, 'Unknown') AS borough, service,
           count(*) AS trips
    FROM {{ all_trips }} LEFT JOIN taxi_zones ON locationid = pulocationid
    WHERE pickup_datetime IS NOT NULL
    GROUP BY ALL
)
