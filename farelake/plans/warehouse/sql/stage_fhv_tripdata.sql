SELECT * FROM {{ staged_fhv_trips }}
