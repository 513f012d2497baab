-- Every period of every good run in upstream's order, unrounded and with repeated weeks kept.
SELECT run_id, pos, week_start, max(amount) FILTER (ord = 1) AS receivable,
    max(amount) FILTER (ord = 2) AS sales_orders, max(amount) FILTER (ord = 3) AS total
FROM good_pages JOIN period_cells USING (response_id) GROUP BY ALL
