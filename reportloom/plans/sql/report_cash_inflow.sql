-- One subsidiary's expected inflow as a category by week matrix per run; returns a row per cell.
SELECT run_id, ord, label AS categoriaCuenta, coalesce(week_pos, 0) AS week_pos, week_start, amount
FROM (SELECT run_id, ord, label FROM good_pages, categories WHERE report = 'cash_inflow' AND scope = '2')
LEFT JOIN week_cells USING (run_id, ord)
