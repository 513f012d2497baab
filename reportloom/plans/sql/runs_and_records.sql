-- The terms that all statements share: attempts, pages, runs, snapshots and their typed records.
WITH
falsy AS (SELECT unnest(['null', 'false', '0', '0.0', '-0.0', '""']) AS text),

kinds(type, kind) AS (VALUES
    ('OBJECT', 'object'), ('ARRAY', 'array'), ('VARCHAR', 'string'), ('BOOLEAN', 'boolean'), ('NULL', 'null'),
    ('BIGINT', 'number'), ('UBIGINT', 'number'), ('DOUBLE', 'number'), (NULL, 'missing')),

categories(ord, metric, label) AS (VALUES
    (1, 'accountsReceivable', 'Cuentas por Cobrar'),
    (2, 'salesOrders', 'Órdenes de Venta'),
    (3, 'totalInflow', 'Total')),

requests AS (
    SELECT *, if(takes_subsidiary, coalesce(nullif(subsidiary, ''), '2'), '') AS scope
    FROM report_requests JOIN report_catalog USING (report)),

attempts AS (
    SELECT DISTINCT ON (response_id)
        responses.*, handling, if(takes_subsidiary, coalesce(nullif(subsidiary, ''), '2'), '') AS scope
    FROM responses JOIN report_catalog USING (report)),

-- DuckDB accepts NaN and trailing commas, and takes a repeated key's first value; hence the pattern and the reversal.
documents AS (
    SELECT *,
        CASE WHEN NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
            THEN json(try_cast(body AS JSON)) END AS doc
    FROM attempts),

document_members AS (
    SELECT *, list_reverse(json_keys(doc)) AS names, list_reverse(json_extract(doc, '$.*')) AS items FROM documents),

envelopes AS (
    SELECT * EXCLUDE (names, items),
        items[list_position(names, 'data')] AS data,
        items[list_position(names, 'error')] AS error,
        items[list_position(names, 'success')]::VARCHAR IS NOT DISTINCT FROM 'false' AS declined,
        coalesce(items[list_position(names, 'hasNextChunk')]::VARCHAR NOT IN (FROM falsy), false) AS has_next,
        list_transform(
            list_transform(['chunk', 'count', 'totalRecords', 'totalChunks'],
                lambda name: try_cast(items[list_position(names, name)]::VARCHAR AS DOUBLE)),
            lambda number: if(number % 1 = 0, number, NULL)) AS claims
    FROM document_members),

payloads AS (
    SELECT *,
        claims[1] AS said_chunk, claims[2] AS said_count, claims[3] AS said_records, claims[4] AS said_chunks,
        if(json_type(error) = 'VARCHAR', nullif(error ->> '$', ''), NULL) AS upstream_error,
        CASE handling
            WHEN 'unchanged' THEN doc
            WHEN 'single_row' THEN json_array(data)
            WHEN 'data_or_self' THEN if(json_type(data) <> 'NULL', data, doc)
            WHEN 'matrix' THEN json_extract(if(data::VARCHAR NOT IN (FROM falsy), data, doc), '$.periods')
            ELSE data END AS payload
    FROM envelopes),

listings AS (
    SELECT *, if(json_type(payload) = 'OBJECT', [payload], coalesce(json_extract(payload, '$[*]'), [])) AS elements
    FROM payloads),

elements AS (
    SELECT response_id, handling, (generate_subscripts(elements, 1) - 1)::INT AS pos, unnest(elements) AS element
    FROM listings),

-- A malformed period has a null amount.
period_cells AS (
    SELECT response_id, pos, ord, label, json_keys(element)[1] AS week_start,
        json_extract(element, '$.*')[1] AS figures,
        coalesce(json_extract(figures, '$.' || metric)::VARCHAR, 'null') AS written,
        CASE WHEN json_type(figures) <> 'NULL'
            THEN if(written IN (FROM falsy), 0, try_cast(written AS DOUBLE)) END AS amount
    FROM elements, categories
    WHERE handling = 'matrix'),

misshapen AS (
    SELECT response_id FROM listings
    WHERE handling IN ('directory', 'matrix') AND json_type(payload) <> 'ARRAY' AND payload::VARCHAR NOT IN (FROM falsy)
    UNION SELECT response_id FROM elements WHERE handling = 'directory' AND json_type(element) = 'NULL'
    UNION SELECT response_id FROM period_cells WHERE amount IS NULL),

judged AS (
    SELECT *, len(elements) AS page_records,
        CASE WHEN transport_error IS NOT NULL OR status IS NULL THEN 'transport'
            WHEN status NOT BETWEEN 200 AND 299 THEN 'http'
            WHEN doc IS NULL THEN 'invalid_json'
            WHEN json_type(doc) = 'NULL' AND handling <> 'unchanged' THEN 'bad_shape'
            WHEN declined AND handling IN ('paged', 'directory') THEN 'upstream'
            WHEN response_id IN (FROM misshapen) THEN 'bad_shape' END AS fault
    FROM listings),

counted AS (
    FROM judged
    QUALIFY row_number() OVER (PARTITION BY run_id, page_no ORDER BY fetched_at DESC, response_id DESC) = 1),

-- The pages from 1 on that lead on without a gap.
leading_pages AS (
    SELECT run_id, page_no FROM counted
    WHERE handling = 'paged' AND fault IS NULL AND has_next AND page_no < 200
    QUALIFY page_no = row_number() OVER (PARTITION BY run_id ORDER BY page_no)),

stops AS (
    SELECT run_id, tenant_id, report, handling, scope, requested_at, (count(l.page_no) + 1)::INT AS stop_page
    FROM counted LEFT JOIN leading_pages l USING (run_id, page_no)
    GROUP BY ALL),

-- A run, with the columns of its last page read.
runs AS (
    SELECT s.*, c.* EXCLUDE (run_id, tenant_id, report, handling, scope, requested_at, page_no),
        CASE WHEN c.page_no IS NULL THEN 'missing_page' WHEN fault IS NOT NULL THEN fault
            WHEN s.handling = 'paged' AND has_next THEN 'page_cap' END AS code
    FROM stops s LEFT JOIN counted c ON c.run_id = s.run_id AND c.page_no = s.stop_page),

good_pages AS (
    SELECT c.* FROM counted c JOIN runs r ON c.run_id = r.run_id AND c.page_no <= r.stop_page WHERE r.code IS NULL),

outcomes AS (
    SELECT runs.*, coalesce(total, 0)::BIGINT AS record_count
    FROM runs LEFT JOIN (SELECT run_id, sum(page_records) AS total FROM good_pages GROUP BY ALL) USING (run_id)),

snapshots AS (
    SELECT run_id, tenant_id, report, scope, requested_at, record_count,
        row_number() OVER series AS place,
        lag(run_id) OVER series AS previous_run_id,
        lead(run_id) OVER series AS next_run_id,
        lead(requested_at) OVER series AS next_requested_at,
        lead(run_id) OVER series IS NULL AS is_current
    FROM outcomes WHERE code IS NULL AND NOT declined
    WINDOW series AS (PARTITION BY tenant_id, report, scope ORDER BY requested_at, run_id)),

raw_records AS (SELECT run_id, report, page_no, pos, element FROM good_pages JOIN elements USING (response_id)),

members AS (
    SELECT run_id, report, page_no, pos,
        unnest(json_keys(element)) AS field_label, unnest(json_extract(element, '$.*')) AS value
    FROM raw_records),

-- One row per record and declared field, with the typed value as text.
cells AS (
    SELECT run_id, report, page_no, pos, field_no, field_name, field_type, is_required, is_record_id, value,
        json_type(element) = 'OBJECT' AS is_object,
        CASE field_type
            WHEN 'flag' THEN (value::VARCHAR IS NOT DISTINCT FROM '"true"')::VARCHAR
            WHEN 'string' THEN if(json_type(value) IN ('VARCHAR', 'BOOLEAN', 'BIGINT', 'UBIGINT'), value ->> '$', NULL)
            WHEN 'date' THEN try_cast(regexp_extract(value ->> '$', '^\d{4}-\d\d-\d\d$') AS DATE)::VARCHAR
            WHEN 'decimal' THEN try_cast(
                if(json_type(value) = 'VARCHAR', regexp_extract(value ->> '$', '^-?\d+(\.\d+)?$'), value::VARCHAR)
                AS DECIMAL(18, 2))::VARCHAR END AS typed
    FROM raw_records JOIN report_fields USING (report)
    LEFT JOIN members USING (run_id, report, page_no, pos, field_label)),

gathered AS (
    SELECT run_id, report, page_no, pos, any_value(typed) FILTER (is_record_id) AS record_id,
        map_from_entries(list((field_name, typed))) AS f, map_from_entries(list((field_name, value::VARCHAR))) AS raw
    FROM cells GROUP BY ALL),

records AS (
    SELECT run_id, report, page_no, pos, record_id,
        f['id'] AS id, f['internalId'] AS internalId, f['name'] AS name, f['email'] AS email,
        f['hasLoginAccess']::BOOLEAN AS hasLoginAccess, raw['hasLoginAccess'] AS written_access,
        if(raw['departamento'] NOT IN (FROM falsy), f['departamento'], '') AS departamento,
        f['customer_id'] AS customer_id, f['parent_id'] AS parent_id, f['sales_region'] AS sales_region,
        f['doc_no'] AS doc_no, f['line_ref'] AS line_ref, f['item'] AS item, f['order_no'] AS order_no,
        f['order_status'] AS order_status, f['opportunity_id'] AS opportunity_id, f['stage'] AS stage,
        f['channel'] AS channel, f['entry_no'] AS entry_no, f['account'] AS account, f['memo'] AS memo,
        f['doc_date']::DATE AS doc_date, f['due_date']::DATE AS due_date,
        f['opened_on']::DATE AS opened_on, f['posted_on']::DATE AS posted_on,
        f['amount']::DECIMAL(18, 2) AS amount, f['quantity']::DECIMAL(18, 2) AS quantity,
        f['credit_limit']::DECIMAL(18, 2) AS credit_limit, f['open_amount']::DECIMAL(18, 2) AS open_amount,
        f['contacts']::DECIMAL(18, 2) AS contacts,
        f['debit']::DECIMAL(18, 2) AS debit, f['credit']::DECIMAL(18, 2) AS credit
    FROM gathered),

-- The keyed records of snapshots.
keyed AS (
    FROM records JOIN snapshots USING (run_id, report) WHERE record_id <> ''
    QUALIFY row_number() OVER (PARTITION BY run_id, record_id ORDER BY page_no DESC, pos DESC) = 1),

unrounded_cells AS (
    SELECT run_id, ord, week_start, min(pos) AS first_pos, arg_max(amount, pos) AS exact
    FROM good_pages JOIN period_cells USING (response_id) GROUP BY ALL),

-- printf rounds the binary value, but takes exact ties, the odd eighths, to even.
week_cells AS (
    SELECT run_id, ord, week_start, (row_number() OVER (PARTITION BY run_id, ord ORDER BY first_pos))::INT AS week_pos,
        if(abs(exact * 8) % 2 = 1, round(exact, 2), printf('%.2f', exact)::DOUBLE) + 0::DOUBLE AS amount
    FROM unrounded_cells),

-- The weeks of snapshots, in exact cents.
weeks AS (
    SELECT snapshots.*, week_start,
        coalesce(try_cast(max(amount) FILTER (ord = 1) AS DECIMAL(18, 2)), 0) AS receivable,
        coalesce(try_cast(max(amount) FILTER (ord = 2) AS DECIMAL(18, 2)), 0) AS sales_orders,
        coalesce(try_cast(max(amount) FILTER (ord = 3) AS DECIMAL(18, 2)), 0) AS total
    FROM snapshots JOIN week_cells USING (run_id) GROUP BY ALL)
