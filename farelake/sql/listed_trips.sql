-- The trips between listed zones, with the names of both.
SELECT t.*, p.zone AS pickup_zone, d.zone AS dropoff_zone,
       coalesce(p.zone, 'Unknown') || ' / ' || coalesce(d.zone, 'Unknown') AS route
FROM {{ all_trips }} t
JOIN taxi_zones p ON p.locationid = t.pulocationid
JOIN taxi_zones d ON d.locationid = t.dolocationid
