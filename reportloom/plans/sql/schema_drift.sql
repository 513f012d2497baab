-- The labels that each tenant's upstream added, dropped or renamed, and when.
WITH seen AS (SELECT DISTINCT run_id, field_label FROM members WHERE report IN (SELECT report FROM report_fields)),
declared AS (
    SELECT DISTINCT run_id, field_label FROM raw_records JOIN report_fields USING (report)
    WHERE json_type(element) = 'OBJECT'),
drifting AS (
    SELECT *, 'undeclared' AS drift FROM (FROM seen EXCEPT FROM declared)
    UNION ALL SELECT *, 'absent' FROM (FROM declared EXCEPT FROM seen))
SELECT tenant_id, report, field_label, drift, count(*) AS snapshots,
    min(requested_at) AS first_seen, max(requested_at) AS last_seen
FROM drifting JOIN snapshots USING (run_id) GROUP BY ALL
