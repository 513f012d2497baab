-- Each line's amount rounded to cents.
SELECT line_id, if(abs(amount * 8) % 2 = 1, round(amount, 2), printf('%.2f', amount)::DOUBLE + 0::DOUBLE) AS amount
FROM order_lines
