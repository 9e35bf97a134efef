SELECT {{ trips_on_day }} AS trips,
       (SELECT d::DATE FROM {{ largest_tip_per_day }}
        WHERE strftime(d, '%Y-%m') = '2021-01' AND m IS NOT NULL ORDER BY m DESC, d LIMIT 1) AS top_tip_day,
       (SELECT coalesce(zone, 'Unknown') FROM {{ popular_destinations }}
        ORDER BY total DESC, 1 LIMIT 1) AS top_destination,
       (SELECT coalesce(pickup_zone, 'Unknown') || ' / ' || coalesce(dropoff_zone, 'Unknown')
        FROM {{ priciest_zone_pairs }}
        WHERE average_total_amt IS NOT NULL ORDER BY round(average_total_amt, 9) DESC, 1 LIMIT 1) AS priciest_pair
