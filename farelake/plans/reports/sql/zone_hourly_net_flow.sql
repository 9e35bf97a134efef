SELECT locationid, isodow(moment)::INT AS iso_weekday, hour(moment)::INT AS hour_of_day,
       count(*) FILTER (flow < 0) AS pickups, count(*) FILTER (flow > 0) AS dropoffs, sum(flow)::BIGINT AS net_inflow
FROM (
    SELECT unnest([pulocationid, dolocationid]) AS locationid, unnest([pickup_datetime, dropoff_datetime]) AS moment,
           unnest([-1, 1]) AS flow
    FROM {{ cab_trips }}
)
WHERE locationid IS NOT NULL AND moment IS NOT NULL
GROUP BY ALL
