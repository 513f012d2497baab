-- The best-selling items of each tenant and region in the current item extract.
WITH sold AS (
    SELECT tenant_id, coalesce(sales_region, '') AS sales_region, item,
        coalesce(sum(quantity), 0)::DECIMAL(28, 2) AS quantity, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
    FROM keyed WHERE is_current AND report = 'region_item_sales_accumulated' AND item <> '' GROUP BY ALL)
SELECT tenant_id, sales_region,
    (row_number() OVER (PARTITION BY tenant_id, sales_region ORDER BY amount DESC, item))::INT AS item_rank,
    item, quantity, amount
FROM sold QUALIFY item_rank <= 5
