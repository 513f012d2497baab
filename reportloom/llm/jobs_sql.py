"""DuckDB reference queries for some jobs, over views of their tables. Used only by tests to verify job results."""

EXACT_DEDUP = r"""
WITH digests AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    row_number() OVER (equal ORDER BY doc_id NULLS LAST) = 1 AS kept, text_sha256
FROM digests
WINDOW equal AS (PARTITION BY text_sha256)
"""

BENCHMARK_CONTAMINATION = r"""
WITH split AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'document' AS side, doc_id AS id, text FROM documents
          UNION ALL SELECT 'item', item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE side = 'item' AND len(words) > 0
), windows AS (
    SELECT side, id, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[n : n + width - 1], ' ') FOR n IN range(1, len(words) - width + 2)]) AS passage
    FROM split JOIN widths ON side = 'document' OR width = least(len(words), 10)
), hit AS (
    SELECT own.id, item.id::VARCHAR AS item_id, unnest(range(own.start, own.start + own.width)) AS word
    FROM windows own JOIN windows item USING (passage)
    WHERE own.side = 'document' AND item.side = 'item'
), found AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids FROM hit GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN found USING (id)
WHERE side = 'document'
"""

INFILLING_ROUND_TRIP = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[A-Za-z]+|[^A-Za-z]') AS units,
        len(units) AS n, sha256('1:' || doc_id) AS digest,
        [('0x' || digest[8 * k + 1 : 8 * k + 8])::BIGINT FOR k IN range(4)] AS h
    FROM documents
), cut AS (
    SELECT doc_id, whole, n, least(h[1] % (n + 1), h[2] % (n + 1)) AS low,
        greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
        coalesce(array_to_string(units[1 : low], ''), '') AS head,
        coalesce(array_to_string(units[low + 1 : high], ''), '') AS middle,
        coalesce(array_to_string(units[high + 1 : n], ''), '') AS tail,
        CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
            WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form, CASE WHEN form <> 'plain' THEN length(head) END AS prefix_chars,
    CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
        WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle ELSE whole END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM cut
"""

# One k-means iteration: assign each subvector to its nearest centroid in ``book_{n}``, then update the codebooks.
_KMEANS_ITERATION_SQL = """,
nearest_{n} AS MATERIALIZED (
    SELECT vec_id, label, part, piece, unnest(min(struct_pack(
        error := list_sum([(x - centre[k]) * (x - centre[k]) FOR x, k IN piece]), entry := entry)))
    FROM pieces JOIN book_{n} USING (part)
    GROUP BY vec_id, label, part, piece
), book_{following} AS MATERIALIZED (
    SELECT part, entry, coalesce(mean, centre) AS centre
    FROM book_{n} LEFT JOIN (
        SELECT part, entry, list(x ORDER BY k) AS mean
        FROM (SELECT part, entry, k, floor(sum(x) / count(*))::BIGINT AS x
              FROM (SELECT part, entry, unnest(piece) AS x, generate_subscripts(piece, 1) AS k FROM nearest_{n})
              GROUP BY ALL)
        GROUP BY ALL) USING (part, entry)
)"""

VECTOR_CODES = f"""
WITH pieces AS MATERIALIZED (
    SELECT vec_id, label, part, [floor(1024 * x::DOUBLE)::BIGINT
        FOR x IN embedding[part * len(embedding) // 4 + 1 : (part + 1) * len(embedding) // 4]] AS piece
    FROM embeddings, range(4) parts(part)
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), book_0 AS MATERIALIZED (
    SELECT part, row_number() OVER (PARTITION BY part ORDER BY vec_id) - 1 AS entry, piece AS centre
    FROM pieces QUALIFY entry < 256
){"".join(_KMEANS_ITERATION_SQL.format(n=n, following=n + 1) for n in range(5))}
SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(error)::BIGINT AS error,
    (sum(sum(error)) OVER (PARTITION BY label))::BIGINT AS label_error,
    (SELECT sha256(string_agg(array_to_string(centre, ','), ',' ORDER BY part, entry)) FROM book_4) AS codebooks_sha256
FROM nearest_4
GROUP BY vec_id, label
"""
