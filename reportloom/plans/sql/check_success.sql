-- Failure envelopes that would reach a spreadsheet as data, because their report does not check success.
SELECT run_id, tenant_id, report, upstream_error, record_count FROM outcomes WHERE code IS NULL AND declined
