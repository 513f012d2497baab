-- Every version of each partner's name, login access and department, for access audits; stored as history.
WITH stretches AS (
    SELECT *, place - row_number() OVER (
        PARTITION BY tenant_id, internalId, name, hasLoginAccess, departamento ORDER BY place) AS stretch
    FROM keyed WHERE report = 'partners')
SELECT tenant_id, internalId,
    (row_number() OVER (PARTITION BY tenant_id, internalId ORDER BY min(place)))::INT AS version_no,
    name, hasLoginAccess, departamento,
    min(requested_at) AS valid_from, last(next_requested_at ORDER BY place) AS valid_to
FROM stretches GROUP BY tenant_id, internalId, name, hasLoginAccess, departamento, stretch
