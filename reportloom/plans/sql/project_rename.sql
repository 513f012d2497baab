-- All lines under their spreadsheet column names.
SELECT line_id, doc_no AS docNo, sales_region AS salesRegion, memo, billed AS isBilled, quantity, amount
FROM order_lines
