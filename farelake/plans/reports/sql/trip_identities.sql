SELECT service, tripid, vendorid, pickup_datetime FROM {{ staged_trips }}
