-- The paged customer extract of each run as typed records, with a block manifest and a summary.
SELECT run_id, page_no, pos, customer_id, name, sales_region, email, parent_id, credit_limit
FROM records WHERE report = 'customers'
