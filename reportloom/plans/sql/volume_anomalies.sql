-- Snapshots that succeeded but hold far fewer or more records than their series usually does.
SELECT run_id, tenant_id, report, record_count,
    median(record_count) OVER (
        PARTITION BY tenant_id, report, scope ORDER BY place ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS baseline,
    CASE WHEN record_count < baseline / 2 THEN 'shrunk' WHEN record_count > baseline * 2 THEN 'grown'
        ELSE 'normal' END AS verdict
FROM snapshots QUALIFY baseline IS NOT NULL
