SELECT count(DISTINCT dispatching_base_num) AS bases FROM {{ fhv_partitioned_clustered }}
