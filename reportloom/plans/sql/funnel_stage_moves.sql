-- How opportunities moved between stages from one funnel snapshot to the next.
SELECT later.tenant_id, earlier.stage AS from_stage, later.stage AS to_stage, count(*) AS moves,
    count(DISTINCT later.record_id) AS opportunities, coalesce(sum(later.amount), 0)::DECIMAL(28, 2) AS amount
FROM keyed later JOIN keyed earlier ON earlier.run_id = later.previous_run_id AND earlier.record_id = later.record_id
WHERE later.report = 'sales_funnel' AND earlier.stage <> later.stage
GROUP BY ALL
