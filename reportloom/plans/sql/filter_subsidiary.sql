-- The lines of one subsidiary, unchanged.
SELECT * FROM order_lines WHERE subsidiary = '2'
