-- The records of the trip files and the zone file, bound by header name.
WITH lines AS (SELECT * FROM {{ csv_lines }} WHERE dataset <> '')
SELECT * FROM {{ typed_from_lines }}
