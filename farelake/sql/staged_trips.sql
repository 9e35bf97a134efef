WITH raw AS {{ cab_trips }}
SELECT * FROM {{ staged_from_raw }}
