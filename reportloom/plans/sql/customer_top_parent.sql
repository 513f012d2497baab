-- Each current customer's top-level parent, so that figures can be grouped by customer family.
WITH RECURSIVE links AS (SELECT tenant_id, customer_id, parent_id FROM keyed WHERE is_current AND report = 'customers'),
descent AS (
    SELECT tenant_id, customer_id, customer_id AS top_id, 0 AS depth, if(parent_id <> '', 'dangling', 'rooted') AS state
    FROM links child
    ANTI JOIN links parent ON parent.tenant_id = child.tenant_id AND parent.customer_id = child.parent_id
    UNION ALL
    SELECT child.tenant_id, child.customer_id, top_id, depth + 1, state
    FROM descent JOIN links child ON child.tenant_id = descent.tenant_id AND child.parent_id = descent.customer_id)
SELECT tenant_id, customer_id, top_id, depth, coalesce(state, 'loop') AS link_state
FROM links LEFT JOIN descent USING (tenant_id, customer_id)
