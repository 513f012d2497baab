-- Stretches in which a tenant's runs kept failing, as with expired credentials or upstream downtime.
WITH timeline AS (
    SELECT *, count(*) FILTER (code IS NULL) OVER in_order AS good_so_far, row_number() OVER in_order AS place,
        lead(requested_at) OVER in_order AS next_requested_at
    FROM runs WHERE report <> 'general_ledger'
    WINDOW in_order AS (PARTITION BY tenant_id ORDER BY requested_at, run_id))
SELECT arg_min(run_id, place) AS first_run_id, tenant_id, arg_min(code, place) AS first_code, count(*) AS failed_runs,
    count(DISTINCT report) AS reports, min(requested_at) AS started_at, max(requested_at) AS last_failed_at,
    last(next_requested_at ORDER BY place) AS recovered_at
FROM timeline WHERE code IS NOT NULL GROUP BY tenant_id, good_so_far HAVING count(*) >= 2
