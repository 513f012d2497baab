-- Cut each tenant's order lines, by date, into CSV files of chunk_size rows; returns a row per file.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY tenant_id ORDER BY doc_date NULLS LAST, line_id) AS row_no,
        count(*) OVER (PARTITION BY tenant_id) AS totalRecords
    FROM order_lines),
blocks AS (
    SELECT tenant_id, ceil(row_no / 3900)::INT AS chunk, count(*) AS row_count,
        arg_min(line_id, row_no) AS first_line_id, arg_max(line_id, row_no) AS last_line_id,
        coalesce(sum(strlen(memo)), 0)::BIGINT AS memo_bytes,
        totalRecords, ceil(totalRecords / 3900)::INT AS totalChunks
    FROM numbered GROUP BY ALL)
SELECT *, chunk < totalChunks AS hasNextChunk FROM blocks
