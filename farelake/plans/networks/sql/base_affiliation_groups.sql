WITH RECURSIVE trips AS {{ staged_fhv_trips }}, links AS (
    SELECT DISTINCT unnest([dispatching_base_num, affiliated_base_number]) AS base,
                    unnest([affiliated_base_number, dispatching_base_num]) AS partner
    FROM trips
), reached AS (
    SELECT base, base AS member FROM links WHERE base IS NOT NULL
    UNION
    SELECT reached.base, partner FROM reached JOIN links ON links.base = member WHERE partner IS NOT NULL
)
SELECT base, min(member) AS group_base, count(*) AS group_size, coalesce(sum(dispatched), 0)::BIGINT AS group_trips
FROM reached
LEFT JOIN (SELECT dispatching_base_num AS member, count(*) AS dispatched FROM trips GROUP BY ALL) USING (member)
GROUP BY base
