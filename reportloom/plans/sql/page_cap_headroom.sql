-- Which tenants' extracts have hit the page cap, or are within a tenth of it.
SELECT tenant_id, report, count(*) - count(code) AS good_runs, count(code) AS capped_runs,
    max(stop_page) FILTER (code IS NULL) AS max_pages,
    arg_max(200 - stop_page, (requested_at, run_id)) AS pages_left,
    arg_max(CASE WHEN code = 'page_cap' THEN 'over' WHEN stop_page >= 180 THEN 'near' ELSE 'ok' END,
        (requested_at, run_id)) AS verdict
FROM runs WHERE handling = 'paged' AND (code IS NULL OR code = 'page_cap') GROUP BY ALL
