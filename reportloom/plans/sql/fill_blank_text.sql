-- Each line's descriptive texts, with blanks in place of nulls.
SELECT line_id, coalesce(sales_region, '') AS sales_region, coalesce(item, '') AS item, coalesce(memo, '') AS memo
FROM order_lines
