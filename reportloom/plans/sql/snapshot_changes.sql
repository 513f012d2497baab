-- Customers, sales orders and ledger lines as a feed of inserts, updates and deletes; stored as changes.
WITH states AS (
    SELECT run_id, next_run_id, record_id, field_no, field_name, typed
    FROM keyed JOIN cells USING (run_id, report, page_no, pos)
    WHERE report IN ('customers', 'sales_orders', 'general_ledger')),
compared AS (
    SELECT run_id, record_id,
        CASE WHEN old.field_no IS NULL THEN 'insert' WHEN new.field_no IS NULL THEN 'delete'
            ELSE 'update' END AS change,
        string_agg(new.field_name, ',' ORDER BY new.field_no) FILTER (old.typed IS DISTINCT FROM new.typed) AS differing
    FROM states new
    FULL JOIN (SELECT * REPLACE (next_run_id AS run_id) FROM states) old USING (run_id, record_id, field_name)
    GROUP BY ALL)
SELECT run_id, record_id, tenant_id, report, previous_run_id, change,
    if(change = 'update', differing, '') AS changed_fields
FROM compared JOIN snapshots USING (run_id)
WHERE change <> 'update' OR differing IS NOT NULL
