SELECT * EXCLUDE (period) FROM {{ valid_fhv_records }} WHERE period BETWEEN '2019-01' AND '2021-07'
