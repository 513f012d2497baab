-- Where each record of every good paged run lies, in upstream's order and with repeats kept.
SELECT run_id, page_no, pos, report, record_id FROM records JOIN report_catalog USING (report) WHERE handling = 'paged'
