-- Publish every report of the catalog and account for each request, answered or not.
SELECT run_id, q.report, q.scope,
    stop_page IS NOT NULL AND o.code IS NULL AS success,
    if(stop_page IS NULL, 'missing_page', o.code) AS code,
    if(success, NULL, coalesce(stop_page, 1)) AS failed_page,
    coalesce(record_count, 0) AS record_count
FROM requests q LEFT JOIN outcomes o USING (run_id)
