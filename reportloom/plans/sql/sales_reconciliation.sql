-- The current document extract against the current line extract, for tenants that have both.
WITH stated AS (
    SELECT tenant_id, doc_no, coalesce(amount, 0) AS doc_amount
    FROM keyed WHERE is_current AND report = 'region_sales_accumulated'),
summed AS (
    SELECT tenant_id, doc_no, count(*) AS line_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS line_amount
    FROM keyed WHERE is_current AND report = 'region_item_sales_accumulated' AND doc_no <> '' GROUP BY ALL)
SELECT tenant_id, doc_no, doc_amount, coalesce(line_count, 0) AS line_count, line_amount,
    CASE WHEN line_amount IS NULL THEN 'no_lines' WHEN doc_amount IS NULL THEN 'no_document'
        WHEN doc_amount = line_amount THEN 'match' ELSE 'differs' END AS verdict
FROM stated FULL JOIN summed USING (tenant_id, doc_no)
WHERE tenant_id IN (SELECT tenant_id FROM snapshots WHERE report = 'region_sales_accumulated')
    AND tenant_id IN (SELECT tenant_id FROM snapshots WHERE report = 'region_item_sales_accumulated')
