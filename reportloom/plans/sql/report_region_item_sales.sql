-- The recent sales lines by region and item of each run, enveloped or bare.
SELECT run_id, pos, line_ref, doc_no, doc_date, sales_region, item, quantity, amount
FROM records WHERE report = 'region_item_sales'
