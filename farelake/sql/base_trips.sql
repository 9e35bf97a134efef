-- The for-hire trips that name a base.
SELECT *, upper(trim(dispatching_base_num, ' ')) AS base FROM fhv_trips WHERE trim(dispatching_base_num, ' ') <> ''
