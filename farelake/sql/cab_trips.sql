SELECT * FROM {{ all_trips }} WHERE service <> 'fhv'
