-- Store each tenant's accumulated sales lines, then bring them up to date with its recent report.
SELECT tenant_id, line_ref, doc_no, doc_date, sales_region, item, quantity, amount, run_id AS source_run_id,
    count(*) OVER same_line = 2 AS in_both
FROM keyed WHERE is_current AND report IN ('region_item_sales_accumulated', 'region_item_sales')
WINDOW same_line AS (PARTITION BY tenant_id, line_ref)
QUALIFY row_number() OVER (same_line ORDER BY requested_at DESC, run_id DESC) = 1
