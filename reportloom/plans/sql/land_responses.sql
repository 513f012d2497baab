-- Store the attempt that counts for every page; returns what was kept and dropped per report and scope.
WITH deliveries AS (
    SELECT a.*,
        row_number() OVER (PARTITION BY a.run_id, a.page_no ORDER BY a.fetched_at DESC, response_id DESC) = 1 AS kept
    FROM responses JOIN attempts a USING (response_id))
SELECT report, scope,
    count(DISTINCT run_id) FILTER (kept) AS runs,
    count(*) FILTER (kept) AS pages,
    coalesce(sum(strlen(body)) FILTER (kept), 0)::BIGINT AS body_bytes,
    max(fetched_at) FILTER (kept) AS last_fetched_at,
    count(*) FILTER (NOT kept) AS dropped_rows
FROM deliveries GROUP BY ALL
