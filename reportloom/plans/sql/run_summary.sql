-- Upstream's final totals and the number of blocks of every good paged run.
SELECT run_id, report, true AS success, try_cast(said_records AS BIGINT) AS totalRecords,
    try_cast(said_chunks AS INT) AS totalChunks, stop_page::BIGINT AS filesGenerated
FROM runs WHERE code IS NULL AND handling = 'paged'
