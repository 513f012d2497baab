import random
import re
from bisect import bisect_left
from collections import defaultdict
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Row

from reportloom.llm import jobs
from reportloom.llm.substring_dedup import (
    MIN_WORDS,
    split_into_chunks,
    gear_hashes,
    remove_repeated_passages,
)
from reportloom.llm.words import Texts
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    to_sorted_tuples,
)

GEAR_TABLE = [int(gear_hashes(np.array([byte]))[0]) for byte in range(256)]


def digests(*texts):
    batch = Texts.of(pa.array(texts))
    chunks = split_into_chunks(batch)
    return chunks.digests(batch)[chunks.owners == len(texts) - 1].tolist()


def find_passage_offsets(data):
    """Yield each passage's (start, end) byte offsets using a non-vectorised scan of the bytes and words."""
    word_spans = [match.span() for match in re.finditer(rb"[^\x20\x09-\x0D]+", data)]
    word_ends = [end for _, end in word_spans]
    rolling_hashes = list(
        accumulate(
            data, lambda acc, byte: (2 * acc + GEAR_TABLE[byte]) % 2**16, initial=0
        )
    )
    hashes = [(rolling_hashes[end] << max(16 - end, 0)) % 2**16 for end in word_ends]
    boundaries = [
        n
        for n, word_hash in enumerate(hashes)
        if word_hash == min(hashes[max(n - 2, 0) : n + 3]) or n == len(word_spans) - 1
    ]
    for start_boundary in [-1, *boundaries]:
        for end_boundary in boundaries[
            bisect_left(boundaries, start_boundary + MIN_WORDS) :
        ][:1]:
            yield word_ends[start_boundary] if start_boundary >= 0 else 0, word_ends[
                end_boundary
            ]
    for start_boundary in [
        boundary
        for boundary in [-1, *boundaries]
        if len(word_spans) - 1 - boundary >= MIN_WORDS
    ][-1:]:
        yield word_ends[start_boundary] if start_boundary >= 0 else 0, word_ends[-1]
    for first_word in range(len(word_spans) - 49):
        stable_boundaries = boundaries[
            bisect_left(
                boundaries, bisect_left(word_ends, word_spans[first_word][0] + 16) + 2
            ) : bisect_left(boundaries, first_word + 48)
        ]
        if (
            not stable_boundaries
            or stable_boundaries[-1] - stable_boundaries[0] < MIN_WORDS
        ):
            yield word_spans[first_word][0], word_ends[first_word + 49]


def brute_force(rows):
    """Yield each document's deduplicated text and removed spans, comparing passages byte for byte."""
    seen = set()
    for doc_id, text, *_ in sorted(rows):
        data, spans = text.encode(), []
        for start, end in sorted(set(find_passage_offsets(data))):
            if data[start:end] not in seen:
                seen.add(data[start:end])
            elif spans and start <= spans[-1][1]:
                spans[-1][1] = max(spans[-1][1], end)
            else:
                spans.append([start, end])
        spans = [
            Row(start=len(data[:start].decode()), end=len(data[:end].decode()))
            for start, end in spans
        ]
        yield doc_id, remove_spans(text, spans), spans, sum(
            end - start for start, end in spans
        )


def find_repeated_window_chars(rows, width):
    """Map each document ID to the character ranges of its previously seen ``width``-word windows."""
    seen, ranges_by_doc = set(), defaultdict(set)
    for doc_id, text, *_ in sorted(rows):
        word_matches = list(re.finditer(r"[^\x20\x09-\x0D]+", text))
        for first, last in zip(word_matches, word_matches[width - 1 :]):
            if (window := text[first.start() : last.end()]) in seen:
                ranges_by_doc[doc_id].add(range(first.start(), last.end()))
            seen.add(window)
    return ranges_by_doc


def remove_spans(text, spans):
    for span in reversed(spans):
        text = text[: span.start] + text[span.end :]
    return text


def test_gear_hashes_match_rolling_hash_recurrence():
    data = np.frombuffer(generate_text(1, 50).encode(), np.uint8)
    expected = 0
    for byte, actual in zip(data, gear_hashes(data)):
        expected = ((expected << 1) + int(gear_hashes(np.array([byte]))[0])) % 2**16
        assert actual == expected


def test_chunks_depend_only_on_nearby_content():
    text = generate_text(1, 2000)
    assert digests(text) == digests("another text", "", text)
    assert (
        len(
            set(digests(text))
            - set(digests(f"{text[:3000]} a few new words {text[3000:]}"))
        )
        <= 4
    )


def test_removes_long_duplicate_passages_and_keeps_short_ones(spark):
    rows = []
    for i in range(300):
        passage = generate_text(f"passage {i}", 51 if i % 2 else MIN_WORDS - 3)
        for id_offset in (0, 1000):
            prefix = generate_text(f"before {i + id_offset}", i % 7 * 9)
            suffix = generate_text(f"after {i + id_offset}", i % 5)
            rows.append((i + id_offset, f"{prefix} {passage} {suffix}"))
    texts = dict(rows)
    for row in remove_repeated_passages(make_documents_df(spark, rows)).collect():
        assert bool(row.spans) == (row.doc_id > 1000 and row.doc_id % 2 == 1)
        assert row.text == remove_spans(texts[row.doc_id], row.spans)
        assert row.removed_chars == len(texts[row.doc_id]) - len(row.text)
        assert all(
            texts[row.doc_id][start:end] in texts[row.doc_id - 1000]
            for start, end in row.spans
        )


def test_detects_every_duplicate_fifty_word_passage(spark):
    num_passages = 20_000
    texts = [
        f"{generate_text(f'before {i} {copy}', 9)} {generate_text(f'passage {i}', 50)} {generate_text(f'after {i} {copy}', 9)}"
        for copy in (0, 1)
        for i in range(num_passages)
    ]
    changed_rows = (
        remove_repeated_passages(make_documents_df(spark, list(enumerate(texts))))
        .where("removed_chars > 0")
        .collect()
    )
    assert len(changed_rows) == num_passages
    for row in changed_rows:
        removed_passages = [texts[row.doc_id][start:end] for start, end in row.spans]
        assert row.doc_id >= num_passages and row.text == remove_spans(
            texts[row.doc_id], row.spans
        )
        assert all(
            len(passage.split()) >= MIN_WORDS
            and passage in texts[row.doc_id - num_passages]
            for passage in removed_passages
        )


def test_edge_case_results_are_independent_of_partitioning(spark):
    cjk_text = "".join(map(chr, random.Random(1).choices(range(0x4E00, 0x5000), k=300)))
    passage = generate_text("twice", 100)
    texts = cjk_text, f"漢{cjk_text}", f"{passage} and again {passage}", "ha " * 500
    rows = edge_case_rows() + list(enumerate(texts, 20))
    result = remove_repeated_passages(
        make_documents_df(spark, rows, partitions=1)
    ).collect()
    assert to_sorted_tuples(result) == to_sorted_tuples(
        remove_repeated_passages(
            make_documents_df(spark, rows, partitions=21)
        ).collect()
    )
    assert to_sorted_tuples(row[:1] for row in result) == to_sorted_tuples(
        row[:1] for row in rows
    )
    assert to_sorted_tuples(row[:1] for row in result if row.spans) == to_sorted_tuples(
        [(4,), (21,), (22,), (23,), (None,)]
    )
    assert {row[:2] for row in result if not row.spans} <= {
        (doc_id, text or "") for doc_id, text, *_ in rows
    }
    assert next(row.text for row in result if row.doc_id == 22).startswith(passage)


def test_deduplicates_thousands_of_passages_in_one_document(spark):
    passage = generate_text("refrain", 60)
    text = " ".join(
        f"{passage} {' '.join(f'é{i}x{j}' for j in range(12))}" for i in range(20_000)
    )
    (row,) = remove_repeated_passages(make_documents_df(spark, [(1, text)])).collect()
    assert len(row.spans) == 19_999 and row.removed_chars == len(text) - len(row.text)
    assert row.text.count(passage) == 1 and row.text.count("x") == 12 * 20_000


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_preserves_document_composed_of_short_duplicates(spark):
    words = generate_text("patchwork", 200).split()
    rows = [(start, " ".join(words[start : start + 20])) for start in range(181)] + [
        (999, " ".join(words))
    ]
    assert (
        remove_repeated_passages(make_documents_df(spark, rows))
        .where("removed_chars > 0")
        .isEmpty()
    )


def test_removes_duplicate_whose_chunks_first_occur_in_other_documents(spark):
    words = generate_text("quoted", 200).split()
    rows = [(start, " ".join(words[start : start + 20])) for start in range(0, 200, 15)]
    rows += [(doc_id, " ".join(words)) for doc_id in (998, 999)]
    changed_df = remove_repeated_passages(make_documents_df(spark, rows)).where(
        "removed_chars > 0"
    )
    assert to_sorted_tuples(changed_df, "doc_id", "text") == [(999, "")]


def test_unchanged_documents_bypass_shuffle_and_python_udfs(
    spark, data_dir, with_settings
):
    with_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    plan = jobs.substring_dedup(spark, data_dir)._jdf.queryExecution().executedPlan()
    while plan.nodeName() != "Union":
        plan = plan.children().head()
    dedup_plan, passthrough_plan = (
        plan.children().apply(branch).toString() for branch in (0, 1)
    )
    assert all(
        operator in dedup_plan and operator not in passthrough_plan
        for operator in ("hashpartitioning(key", "MapInArrow")
    )


def test_job_removes_only_true_duplicates_and_detects_all_long_ones(
    spark, data_dir, supplied_rows
):
    result = jobs.substring_dedup(spark, data_dir).collect()
    assert to_sorted_tuples(result) == to_sorted_tuples(brute_force(supplied_rows))

    texts = {doc_id: text for doc_id, text, *_ in supplied_rows}
    short_windows, long_windows = (
        find_repeated_window_chars(supplied_rows, width) for width in (MIN_WORDS, 50)
    )
    assert long_windows
    for doc_id, _, spans, _ in result:
        text, removed_offsets = texts[doc_id], set(
            chain(*(range(*span) for span in spans))
        )
        assert all(
            text[offset].isspace()
            for offset in removed_offsets.difference(*short_windows[doc_id])
        )
        for window in long_windows[doc_id]:
            assert (
                len(
                    "".join(
                        text[offset] if offset in removed_offsets else " "
                        for offset in window
                    ).split()
                )
                >= MIN_WORDS
            )
