-- The partner directory of each run, renamed and typed, with a count that is recomputed, not trusted.
SELECT run_id, pos, id, internalId, name, hasLoginAccess, departamento,
    count(*) OVER (PARTITION BY run_id) AS record_count
FROM records WHERE report = 'partners'
