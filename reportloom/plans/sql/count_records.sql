-- The recounted records of every good partner run, beside the count that upstream claimed.
SELECT run_id, true AS success, record_count AS count, try_cast(said_count AS BIGINT) AS upstream_count,
    record_count IS NOT DISTINCT FROM upstream_count AS agrees
FROM outcomes WHERE code IS NULL AND report = 'partners'
