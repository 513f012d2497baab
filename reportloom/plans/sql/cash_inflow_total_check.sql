-- The weeks in which upstream's total is not the sum of its parts.
SELECT run_id, week_start, receivable, sales_orders, total,
    (total::DECIMAL(20, 2) - receivable - sales_orders)::DECIMAL(28, 2) AS difference
FROM weeks WHERE abs(difference) > 0.01
