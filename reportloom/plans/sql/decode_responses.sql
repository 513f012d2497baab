-- For every attempt, whether its body is strict JSON and what kind of value each unwrapping rule finds.
SELECT response_id, doc IS NOT NULL AS valid, d.kind AS doc_kind,
    CASE WHEN d.kind <> 'null' THEN m.kind END AS data_kind,
    CASE WHEN d.kind <> 'null' THEN if(m.kind IN ('null', 'missing'), d.kind, m.kind) END AS or_self_kind,
    CASE WHEN d.kind <> 'null' THEN if(data::VARCHAR NOT IN (FROM falsy), m.kind, d.kind) END AS truthy_kind
FROM envelopes
LEFT JOIN kinds d ON d.type = json_type(doc)
JOIN kinds m ON m.type IS NOT DISTINCT FROM json_type(data)
