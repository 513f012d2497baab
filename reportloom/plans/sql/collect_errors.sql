-- Split the runs: errors gets each failed run's first fault, good_responses the pages of the others.
WITH messages(code, message) AS (VALUES
    ('missing_page', 'no response has landed'),
    ('transport', 'no whole reply came'),
    ('http', 'upstream answered with an error status'),
    ('invalid_json', 'the reply is not valid JSON'),
    ('bad_shape', 'the reply does not have the shape of this report'),
    ('upstream', 'upstream reported a failure'),
    ('page_cap', 'the run needs more pages than the cap allows'))
SELECT run_id, report, stop_page AS page_no, false AS success, code,
    CASE code WHEN 'transport' THEN transport_error WHEN 'upstream' THEN upstream_error
        WHEN 'http' THEN if(report = 'general_ledger', NULL, nullif(body, '')) END AS detail,
    concat_ws(': ', 'Page ' || stop_page, message, coalesce(detail, CASE WHEN code = 'upstream'
        AND runs.error::VARCHAR NOT IN (FROM falsy WHERE report = 'partners' OR text IN ('null', '""'))
        THEN runs.error::VARCHAR END)) AS error
FROM runs JOIN messages USING (code)
