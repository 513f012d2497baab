-- Extracts that succeeded but contradict themselves, or repeat records because upstream's order shifted.
WITH overlapping AS (
    SELECT run_id FROM records WHERE record_id <> '' GROUP BY run_id, record_id HAVING count(DISTINCT page_no) > 1),
misstated AS (
    SELECT run_id, p.report, record_count,
        count(*) FILTER (p.said_count IS DISTINCT FROM p.page_records) AS wrong_counts,
        count(*) FILTER (p.said_chunk IS DISTINCT FROM page_no) AS wrong_echoes,
        count(*) FILTER (p.said_records IS DISTINCT FROM record_count) AS wrong_totals
    FROM good_pages p JOIN outcomes USING (run_id) WHERE p.handling = 'paged' GROUP BY ALL),
audited AS (
    SELECT m.*, count(o.run_id) AS overlapping_ids FROM misstated m LEFT JOIN overlapping o USING (run_id) GROUP BY ALL)
SELECT *, wrong_counts + wrong_echoes + wrong_totals + overlapping_ids = 0 AS consistent FROM audited
