-- Whether its run uses each landed attempt, so that retries and over-fetching can be measured and trimmed.
SELECT a.response_id, run_id, page_no,
    CASE WHEN a.response_id NOT IN (SELECT response_id FROM counted) THEN 'superseded'
        WHEN page_no <= stop_page THEN 'read' WHEN code IS NULL THEN 'surplus' ELSE 'stranded' END AS disposition,
    stop_page
FROM attempts a JOIN runs USING (run_id) WHERE a.handling = 'paged'
