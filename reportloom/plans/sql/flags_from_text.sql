-- Each line's billed flag as a boolean.
SELECT line_id, billed IS NOT DISTINCT FROM 'true' AS billed FROM order_lines
