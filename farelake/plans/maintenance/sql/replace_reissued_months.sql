SELECT * FROM {{ all_versions }} QUALIFY rank() OVER (PARTITION BY file_month ORDER BY issued_at DESC NULLS LAST) = 1
