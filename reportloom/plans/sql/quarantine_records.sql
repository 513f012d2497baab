-- Send each record to its report's typed table or, with its JSON, to quarantine; returns the violations.
SELECT DISTINCT run_id, page_no, pos, if(is_object, field_name, '') AS field_name, report,
    CASE WHEN NOT is_object THEN 'not_object'
        WHEN coalesce(value::VARCHAR, 'null') IN ('null', '""') THEN if(is_required, 'required', NULL)
        WHEN typed IS NULL THEN 'wrong_type' END AS problem
FROM cells SEMI JOIN snapshots USING (run_id)
WHERE problem IS NOT NULL
