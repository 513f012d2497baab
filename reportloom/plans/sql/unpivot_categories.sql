-- The same periods in long form, one row per category, as BI tools like them.
SELECT run_id, pos, ord, label AS categoriaCuenta, week_start, amount
FROM good_pages JOIN period_cells USING (response_id)
