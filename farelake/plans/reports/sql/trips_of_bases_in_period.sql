{{ trips_of_bases }} INTERSECT ALL {{ fhv_trips_in_period }}
