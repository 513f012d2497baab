-- The pages to fetch again so that broken runs resume; stored as requests that the paged scan takes.
WITH landed AS (SELECT *, fault IS NULL AND page_no <= 200 AS sound FROM counted),
ends AS (
    SELECT run_id, coalesce(
        min(page_no) FILTER (sound AND NOT has_next),
        least(200, max(if(sound, greatest(page_no + 1, said_chunks), page_no))))::INT AS last_page
    FROM landed WHERE handling = 'paged' AND run_id IN (SELECT run_id FROM runs WHERE code <> 'page_cap') GROUP BY ALL),
wanted AS (SELECT *, unnest(generate_series(1, last_page))::INT AS page_no FROM ends),
tries AS (SELECT run_id, page_no, count(*) AS tries FROM attempts GROUP BY ALL)
SELECT run_id, page_no, coalesce(fault, 'missing_page') AS reason, coalesce(tries, 0) AS attempts, last_page
FROM wanted LEFT JOIN landed USING (run_id, page_no) LEFT JOIN tries USING (run_id, page_no)
WHERE sound IS NOT TRUE
