-- Each tenant's current sales by region and month, with the year to date.
WITH months AS (
    SELECT tenant_id, coalesce(sales_region, '') AS sales_region, date_trunc('month', doc_date)::DATE AS month_start,
        count(*) AS documents, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
    FROM keyed WHERE is_current AND report = 'region_sales_accumulated' AND doc_date IS NOT NULL GROUP BY ALL)
SELECT *, (sum(amount) OVER same_year)::DECIMAL(28, 2) AS year_to_date
FROM months WINDOW same_year AS (PARTITION BY tenant_id, sales_region, year(month_start) ORDER BY month_start)
