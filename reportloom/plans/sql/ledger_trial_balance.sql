-- A monthly trial balance with running account balances, from each tenant's current feed.
WITH months AS (
    SELECT tenant_id, coalesce(account, '') AS account, date_trunc('month', posted_on)::DATE AS month_start,
        count(*) AS line_count,
        coalesce(sum(debit), 0)::DECIMAL(28, 2) AS debit, coalesce(sum(credit), 0)::DECIMAL(28, 2) AS credit
    FROM keyed WHERE is_current AND report = 'general_ledger' AND posted_on IS NOT NULL GROUP BY ALL)
SELECT *, (sum(debit - credit) OVER so_far)::DECIMAL(28, 2) AS closing_balance
FROM months WINDOW so_far AS (PARTITION BY tenant_id, account ORDER BY month_start)
