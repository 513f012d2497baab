"""Benchmark contamination detection by winnowing (Schleimer et al., 2003), using only DataFrame functions.

Every word n-gram is hashed, and the minimum hash in each sliding window is selected as a *fingerprint*. A document
that contains a window of a benchmark item has the same minimum hash there, so joining on fingerprints finds every
match while using fewer than a third of the n-grams. Each candidate is then expanded to its full window and verified
word for word, so hash collisions cannot cause false matches.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    array_position,
    bit_xor,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    ifnull,
    inline,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from reportloom.functions.common import column, first_match
from reportloom.llm.rows import (
    Materializer,
    doc_key_column,
    scratch_space,
    broadcast_if_small,
    stored,
    doc_text_column,
    with_keys,
)
from reportloom.llm.sieve import Sieve

WINDOW_WORDS = 10
GRAM_WORDS = 5

# Java regexes match a class of individual characters with one lookup, but check ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words``, matched word count ``n_hit``, ``spans`` and ``item_ids``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item's windows are its
    runs of ``window_words`` words; a shorter item is a single window, and an item with no words has none. A word is
    matched if it falls within any occurrence of a window. Spans are zero-based, end-exclusive word offsets.
    ``item_ids`` lists the items with a matching window as sorted strings, and ``key`` is the document's join key.

    ``gram_words`` affects performance only. Null and empty documents have no words, and duplicate rows each get a
    result. Benchmark rows with the same id count as one item, as do all rows with a null id, which sorts first.
    """
    if min(window_words, gram_words) < 1:
        raise ValueError("windows and grams need at least one word")
    texts = documents.select(
        doc_key_column(id_col, text_col), doc_text_column(text_col)
    )
    # Wrap the id in a struct so that collect_set does not drop null ids.
    item = struct(column(item_id_col).cast("string").alias("id")).alias("item")
    with scratch_space(documents.sparkSession) as materialize:
        windows, item_sets = _build_window_index(
            benchmark.select(item, doc_text_column(item_text_col)),
            window_words,
            materialize,
        )
        candidates = materialize(
            _find_candidate_matches(texts, windows, gram_words, materialize)
        )
        summary = stored(
            _summarize_matches(
                materialize(_verify_matches(candidates, texts, windows)), item_sets
            )
        )

    n_words = regexp_count("text", lit(_WORD_PATTERN)).cast("long").alias("n_words")
    contamination = (
        texts.select("key", n_words).join(summary, "key", "left").fillna(0, ["n_hit"])
    )
    array_cols = (ifnull(name, array()).alias(name) for name in ("spans", "item_ids"))
    return contamination.select("key.doc_id", "n_words", "n_hit", *array_cols, "key")


def drop_contaminated(
    documents: DataFrame,
    contamination: DataFrame,
    max_share: float = 0.0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop documents whose matched word fraction in ``contamination`` exceeds ``max_share``, keeping all columns."""
    contaminated_keys = stored(
        contamination.where(col("n_hit") > max_share * col("n_words"))
        .select("key")
        .distinct()
    )
    keyed_docs = with_keys(documents, doc_key_column(id_col, text_col))
    return keyed_docs.join(
        broadcast_if_small(contaminated_keys), "key", "left_anti"
    ).select("document.*")


def compute_fingerprints(
    texts: DataFrame, widths: Sequence[int], gram_words: int
) -> DataFrame:
    """Return the text ``key``, ``fingerprint`` and word offset ``at`` of every fingerprint for these window widths.

    A window shorter than ``gram_words`` is hashed as a single n-gram. Of the other widths, only the narrowest is
    winnowed, since the minimum of a wider window is also the minimum of some narrower one.
    """
    min_widths = {
        min(width, gram_words): width for width in sorted(widths, reverse=True)
    }
    hash_cols = {
        f"grams_{size}": _gram_hashes(col("words"), size) for size in min_widths
    }
    fingerprints = (
        _winnow(col(f"grams_{size}"), width - size + 1)
        for size, width in min_widths.items()
    )
    return (
        texts.select("key", _tokenize())
        .withColumns(hash_cols)
        .select("key", inline(concat(*fingerprints)))
    )


def _build_window_index(
    items: DataFrame, window_words: int, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct ``(window, width, holders)`` rows and a lookup table from ``holders`` to ``item``.

    ``holders`` is a hash of the set of items containing the window. Windows from the same passage share that set,
    so a document joins to each item roughly once rather than once per window.
    """
    words, width = col("words"), col("width")
    tokenized = items.select("item", _tokenize()).withColumn(
        "width", least(F.size(words), lit(window_words))
    )
    all_windows = transform(
        _window_starts(words, width), lambda start: _window_at(words, start, width)
    )
    item_windows = materialize(
        tokenized.select("item", "width", explode(all_windows).alias("window"))
        .where("window != ''")
        .distinct()
    )
    windows = materialize(
        item_windows.groupBy("window", "width").agg(
            bit_xor(xxhash64("item")).alias("holders")
        )
    )
    return windows, materialize(
        item_windows.join(windows, ["window", "width"])
        .select("holders", "item")
        .distinct()
    )


def _find_candidate_matches(
    texts: DataFrame, windows: DataFrame, gram_words: int, materialize: Materializer
) -> DataFrame:
    """Join on fingerprints and collect the start and width of each candidate window into ``places``, per ``key``."""
    widths = [row.width for row in windows.select("width").distinct().collect()] or [
        gram_words
    ]
    words, grams = col("words"), col("grams")
    hashes = first_match(
        (col("width") == width, _gram_hashes(words, min(width, gram_words)))
        for width in widths
    )
    hashed = windows.select("width", split("window", " ").alias("words")).withColumn(
        "grams", hashes
    )
    offset = array_position(grams, array_min(grams)).cast("int") - 1
    # Deduplicate to one row per fingerprint, width and offset, however many windows share the fingerprint.
    lookup = materialize(
        hashed.select(
            array_min(grams).alias("fingerprint"), "width", offset.alias("offset")
        ).distinct()
    )

    fingerprints = Sieve.of(lookup, "fingerprint").possible(
        compute_fingerprints(texts, widths, gram_words)
    )
    span = struct((col("at") - col("offset")).alias("start"), "width")
    return (
        fingerprints.join(broadcast_if_small(lookup), "fingerprint")
        .groupBy("key")
        .agg(collect_set(span).alias("places"))
    )


def _verify_matches(
    candidates: DataFrame, texts: DataFrame, windows: DataFrame
) -> DataFrame:
    """Return the ``key``, ``start``, ``width`` and ``holders`` of candidates that exactly match a benchmark window."""
    candidate_docs = (
        Sieve.of(candidates, "key")
        .possible(texts)
        .dropDuplicates(["key"])
        .join(candidates, "key")
    )

    def with_window(span: Column) -> Column:
        return span.withField(
            "window", _window_at(col("words"), span["start"], span["width"])
        )

    doc_windows = candidate_docs.select("key", "places", _tokenize()).select(
        "key", inline(transform("places", with_window))
    )
    return doc_windows.join(windows, ["window", "width"]).drop("window")


def _summarize_matches(matches: DataFrame, item_sets: DataFrame) -> DataFrame:
    covered = sequence("start", col("start") + col("width") - 1)
    positions = sort_array(array_distinct(flatten(collect_list(covered))))
    matched_positions = col("hit")

    def boundaries(step: int) -> Column:
        return F.filter(
            matched_positions,
            lambda pos, i: ~get(matched_positions, i + step).eqNullSafe(pos + step),
        )

    spans = zip_with(
        boundaries(-1),
        boundaries(1),
        lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
    )
    doc_hits = matches.groupBy("key").agg(positions.alias("hit"))
    items = matches.select("key", "holders").distinct().join(item_sets, "holders")
    item_ids = items.groupBy("key").agg(
        sort_array(collect_set("item"))["id"].alias("item_ids")
    )
    return doc_hits.select(
        "key",
        F.size(matched_positions).cast("long").alias("n_hit"),
        spans.alias("spans"),
    ).join(item_ids, "key")


def _tokenize() -> Column:
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0).alias("words")


def _window_starts(values: Column, width: Column | int) -> Column:
    """Return the zero-based start index of every full window of ``width`` values."""
    return when(
        F.size(values) >= width, sequence(lit(0), F.size(values) - width)
    ).otherwise(array())


def _window_at(words: Column, start: Column, width: Column) -> Column:
    # Avoid ``slice``, which would copy the whole array on every call inside a lambda.
    return array_join(
        transform(sequence(start, start + width - 1), lambda i: get(words, i)), " "
    )


def _gram_hashes(words: Column, size: int) -> Column:
    return transform(
        _window_starts(words, size),
        lambda i: xxhash64(*(get(words, i + n) for n in range(size))),
    )


def _winnow(hashes: Column, width: int) -> Column:
    """Select the leftmost minimum of each window of ``width`` hashes, as distinct ``(fingerprint, at)`` structs."""
    if width == 1:
        return transform(
            hashes,
            lambda gram_hash, i: struct(gram_hash.alias("fingerprint"), i.alias("at")),
        )

    def find_position(min_hash: Column, start: Column) -> Column:
        return start + first_match(
            (get(hashes, start + n) == min_hash, n) for n in range(width)
        )

    minima = transform(
        _window_starts(hashes, width),
        lambda i: least(*(get(hashes, i + n) for n in range(width))),
    )
    positions = array_distinct(transform(minima, find_position))
    return transform(
        positions, lambda i: struct(get(hashes, i).alias("fingerprint"), i.alias("at"))
    )
