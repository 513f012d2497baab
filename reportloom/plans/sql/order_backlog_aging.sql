-- Each tenant's current sales orders, banded by how far they are past their delivery date.
SELECT tenant_id,
    CASE WHEN delay IS NULL THEN 'undated' WHEN delay <= 0 THEN 'not_due' WHEN delay <= 30 THEN '1_30'
        WHEN delay <= 60 THEN '31_60' WHEN delay <= 90 THEN '61_90' ELSE 'over_90' END AS age_band,
    count(*) AS order_count, coalesce(sum(open_amount), 0)::DECIMAL(28, 2) AS open_amount
FROM (SELECT *, requested_at::DATE - due_date AS delay FROM keyed WHERE is_current AND report = 'sales_orders')
GROUP BY ALL
