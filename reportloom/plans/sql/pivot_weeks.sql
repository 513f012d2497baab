-- All good runs in one wide table, with a column for each of weeks.
SELECT run_id, ord, scope, label AS categoriaCuenta,
    max(amount) FILTER (week_start = '2026-03-02') AS week_2026_03_02,
    max(amount) FILTER (week_start = '2026-03-09') AS week_2026_03_09,
    max(amount) FILTER (week_start = '2026-03-16') AS week_2026_03_16,
    max(amount) FILTER (week_start = '2026-03-23') AS week_2026_03_23
FROM (SELECT run_id, scope, ord, label FROM good_pages, categories WHERE report = 'cash_inflow')
LEFT JOIN week_cells USING (run_id, ord)
GROUP BY ALL
