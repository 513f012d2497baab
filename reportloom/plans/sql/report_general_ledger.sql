-- Each ledger feed document, unchanged in value; returns its typed lines.
SELECT run_id, pos, line_ref, entry_no, posted_on, account, debit, credit, memo
FROM records WHERE report = 'general_ledger'
