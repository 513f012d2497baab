-- For every paged run, the pages it read and whether the page cap failed it.
SELECT run_id, report, stop_page AS pages_read, code IS NOT DISTINCT FROM 'page_cap' AS capped
FROM runs WHERE handling = 'paged'
