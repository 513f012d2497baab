-- Every order of every sales-order snapshot, with its customer as known at that time.
WITH known AS (
    SELECT o.run_id, arg_max(c.run_id, c.place) AS customers_run_id
    FROM snapshots o
    LEFT JOIN snapshots c ON c.report = 'customers' AND c.tenant_id = o.tenant_id AND c.requested_at <= o.requested_at
    WHERE o.report = 'sales_orders' GROUP BY ALL)
SELECT o.run_id, o.pos, o.order_no, o.customer_id, customers_run_id, c.run_id IS NOT NULL AS matched,
    c.name AS customer_name, c.sales_region, c.credit_limit
FROM records o JOIN known USING (run_id)
LEFT JOIN keyed c ON c.run_id = customers_run_id AND c.record_id = o.customer_id
