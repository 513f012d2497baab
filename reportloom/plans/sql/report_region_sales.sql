-- The recent regional sales documents of each run, enveloped or bare.
SELECT run_id, pos, doc_no, doc_date, customer_id, sales_region, amount
FROM records WHERE report = 'region_sales'
