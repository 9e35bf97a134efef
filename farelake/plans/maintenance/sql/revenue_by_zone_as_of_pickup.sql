SELECT pulocationid, locationid IS NOT NULL AS listed, borough, zone, count(*) AS trips,
       sum(total_amount::TEXT::DECIMAL(38, 2)) AS total_amount
FROM yellow_trips
ASOF LEFT JOIN (SELECT DISTINCT snapshot_date AS in_force FROM zone_snapshots) ON tpep_pickup_datetime::DATE >= in_force
LEFT JOIN zone_snapshots ON snapshot_date = in_force AND locationid = pulocationid
GROUP BY ALL
