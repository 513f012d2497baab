-- The paged history of sales lines by region and item, the largest extract.
SELECT run_id, page_no, pos, line_ref, doc_no, doc_date, sales_region, item, quantity, amount
FROM records WHERE report = 'region_item_sales_accumulated'
