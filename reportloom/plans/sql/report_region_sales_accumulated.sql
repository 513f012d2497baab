-- The paged history of regional sales documents. Upstream accumulates it; nothing is summed here.
SELECT run_id, page_no, pos, doc_no, doc_date, customer_id, sales_region, amount
FROM records WHERE report = 'region_sales_accumulated'
