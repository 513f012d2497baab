-- The entries of every delivered feed that do not balance, which shows repeated, lost or unreadable lines.
WITH entries AS (
    SELECT run_id, coalesce(entry_no, '') AS entry_no, tenant_id, count(*) AS line_count,
        coalesce(sum(debit), 0)::DECIMAL(28, 2) AS debit, coalesce(sum(credit), 0)::DECIMAL(28, 2) AS credit
    FROM records JOIN snapshots USING (run_id, report) WHERE report = 'general_ledger' GROUP BY ALL)
SELECT *, (debit - credit)::DECIMAL(28, 2) AS difference FROM entries WHERE debit <> credit
