-- The blocks of every good paged run, as upstream numbered and counted them.
SELECT run_id, page_no, report, try_cast(said_chunk AS INT) AS chunk, try_cast(said_count AS BIGINT) AS count
FROM good_pages WHERE handling = 'paged'
