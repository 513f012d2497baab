-- How the expected inflow of each week was revised from run to run.
WITH steps AS (
    SELECT *, total::DECIMAL(20, 2) - lag(total) OVER (PARTITION BY tenant_id, scope, week_start ORDER BY place) AS step
    FROM weeks)
SELECT tenant_id, scope, week_start, count(*) AS figures, arg_min(total, place) AS first_total,
    arg_max(total, place) AS last_total, count(*) FILTER (step <> 0) AS revisions,
    coalesce(max(abs(step)), 0)::DECIMAL(28, 2) AS largest_step
FROM steps GROUP BY ALL
