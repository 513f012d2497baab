-- How many calls each tenant had in flight at once, beside throttled replies, to choose max_per_tenant.
WITH calls AS (
    SELECT response_id, tenant_id, status, fetched_at - to_milliseconds(elapsed_ms) AS started, fetched_at AS ended
    FROM attempts WHERE elapsed_ms > 0 AND report <> 'general_ledger'),
starts AS (
    SELECT a.*, count(*) AS in_flight
    FROM calls a JOIN calls b ON a.tenant_id = b.tenant_id AND b.started <= a.started AND a.started < b.ended
    GROUP BY ALL)
SELECT tenant_id, started::DATE AS call_day, count(*) AS calls, count(*) FILTER (status = 429) AS throttled,
    max(in_flight) AS peak
FROM starts GROUP BY ALL
