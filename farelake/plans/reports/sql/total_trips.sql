SELECT count(*) AS trips FROM {{ all_trips }}
