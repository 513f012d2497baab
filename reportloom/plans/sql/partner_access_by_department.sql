-- Current partners with login access per department, and the flags whose spelling makes that count doubtful.
SELECT tenant_id, coalesce(departamento, '') AS departamento, count(*) AS partners,
    count(*) FILTER (hasLoginAccess) AS with_access,
    count(*) FILTER (coalesce(written_access, '') NOT IN ('"true"', '"false"')) AS doubtful
FROM keyed WHERE is_current AND report = 'partners' GROUP BY ALL
