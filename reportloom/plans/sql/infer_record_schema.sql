-- A record schema for each report from all its snapshots, with the evidence; stored as inferred_fields.
WITH totals AS (
    SELECT report, count(*) AS objects FROM raw_records SEMI JOIN snapshots USING (run_id)
    WHERE json_type(element) = 'OBJECT' AND report NOT IN ('cash_inflow', 'entered_orders') GROUP BY ALL),
evidence AS (
    SELECT report, field_label,
        count(*) FILTER (kind = 'string') AS strings, count(*) FILTER (kind = 'number') AS numbers,
        count(*) FILTER (kind = 'boolean') AS booleans, count(*) FILTER (kind IN ('array', 'object')) AS nested,
        count(*) FILTER (kind = 'null') AS nulls, max(objects) - count(*) AS absent
    FROM members SEMI JOIN snapshots USING (run_id) JOIN totals USING (report) JOIN kinds ON type = json_type(value)
    GROUP BY ALL)
SELECT *,
    CASE greatest(strings, numbers, booleans, nested)
        WHEN strings THEN 'string' WHEN numbers THEN 'number' WHEN booleans THEN 'boolean'
        ELSE 'nested' END AS inferred_type
FROM evidence
