-- Each subsidiary's current weekly inflow, set against its current purchase commitments.
WITH entries AS (
    SELECT tenant_id, scope, unnest(json_extract(data, '$.Semanas[*]')) AS entry
    FROM good_pages WHERE report = 'purchase_orders' AND run_id IN (SELECT run_id FROM snapshots WHERE is_current)),
going AS (
    SELECT tenant_id, scope, entry ->> 'Semana' AS week_start,
        sum(try_cast(entry ->> 'Importe' AS DECIMAL(18, 2))) FILTER (
            json_type(entry, '$.Importe') <> 'VARCHAR' OR regexp_full_match(entry ->> 'Importe', '-?\d+(\.\d+)?')
        ) AS due
    FROM entries WHERE json_type(entry, '$.Semana') = 'VARCHAR' GROUP BY ALL)
SELECT tenant_id, scope, week_start, coalesce(total, 0) AS inflow, coalesce(due, 0)::DECIMAL(28, 2) AS outflow,
    (inflow - outflow)::DECIMAL(28, 2) AS net
FROM (FROM weeks WHERE is_current) FULL JOIN going USING (tenant_id, scope, week_start)
