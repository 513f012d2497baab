-- Number all lines by date, order and id, and give each its block and its place in it.
SELECT line_id, row_number() OVER (ORDER BY doc_date NULLS LAST, doc_no NULLS LAST, line_id) AS row_no,
    ((row_no - 1) // 3900 + 1)::INT AS chunk, ((row_no - 1) % 3900)::INT AS pos
FROM order_lines
