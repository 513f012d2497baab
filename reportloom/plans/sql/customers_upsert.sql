-- Build the customer master from the runs requested before cutover, then catch it up with the rest.
SELECT tenant_id, customer_id, name, sales_region, email, parent_id, credit_limit,
    arg_min(run_id, place) OVER sightings AS first_run_id, run_id AS last_run_id, is_current AS is_active
FROM keyed WHERE report = 'customers'
WINDOW sightings AS (PARTITION BY tenant_id, customer_id)
QUALIFY place = max(place) OVER sightings
