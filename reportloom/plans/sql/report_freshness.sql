-- Which run each workbook should be served, and how stale it is; stored as current_runs.
WITH placed AS (
    SELECT *, run_id IN (SELECT run_id FROM snapshots) AS is_snapshot, max(requested_at) OVER () AS newest,
        row_number() OVER (PARTITION BY tenant_id, report, scope ORDER BY requested_at, run_id) AS place
    FROM requests)
SELECT tenant_id, report, scope, count(*) AS requests, count(*) FILTER (is_snapshot) AS snapshots,
    arg_max(run_id, place) FILTER (is_snapshot) AS current_run_id,
    count(*) - coalesce(max(place) FILTER (is_snapshot), 0) AS misses,
    min(epoch_us(newest) - epoch_us(requested_at)) FILTER (is_snapshot) // 1000000 AS stale_seconds
FROM placed GROUP BY ALL
