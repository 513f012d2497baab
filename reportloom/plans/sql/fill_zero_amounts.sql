-- Each line's figures, with zeros in place of nulls.
SELECT line_id, coalesce(quantity, 0) AS quantity, if(NOT isnan(amount), amount, 0) AS amount FROM order_lines
