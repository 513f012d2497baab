-- One subsidiary's lines with every clean-up step applied, in a single pass without a shuffle.
SELECT line_id, doc_no AS docNo, coalesce(sales_region, '') AS salesRegion, coalesce(memo, '') AS memo,
    billed IS NOT DISTINCT FROM 'true' AS isBilled, coalesce(quantity, 0) AS quantity,
    CASE WHEN amount IS NULL OR isnan(amount) THEN 0 WHEN abs(amount * 8) % 2 = 1 THEN round(amount, 2)
        ELSE printf('%.2f', amount)::DOUBLE + 0::DOUBLE END AS amount
FROM order_lines WHERE subsidiary = '2'
