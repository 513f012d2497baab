"""Small test corpora. All texts are synthetic."""

import random
import re
from itertools import accumulate

import pyarrow as pa

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "node",
    "root",
    "size",
    "kept",
    "score",
    "count",
    "document",
    "rank",
    "a.b",
)

_SYLLABLES = [consonant + vowel for consonant in "bdklmnprst" for vowel in "aeioé"]
_VOCABULARY = _SYLLABLES + [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ("n", "sta")
]
_ZIPF_CUM_WEIGHTS = list(
    accumulate(1 / rank for rank in range(2, len(_VOCABULARY) + 2))
)


def generate_text(seed, num_words):
    return " ".join(
        random.Random(seed).choices(
            _VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words
        )
    )


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def split_words(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def edge_case_rows():
    """Return rows covering nulls in each column, empty and very long texts, ties, duplicate rows and duplicate IDs."""
    shared_text = generate_text("shared", 120)
    return [
        (1, shared_text, "en", "web"),
        (1, shared_text, "en", "web"),
        (2, shared_text.replace(" ", " \t\n"), "en", "books"),
        (3, shared_text.upper(), "de", "web"),
        (4, apply_random_edits(shared_text, 4, 1), "en", None),
        (5, None, "en", "web"),
        (6, "", None, "web"),
        (7, " \r\n\x0b\x0c", "en", "blank"),
        (8, "one", "en", "Web"),
        (8, "two words", "fr", "web"),
        (9, "Two  WORDS", "fr", "\U0001f600"),
        (10, "a\x00b\x1c c\x85d\xa0e \U0001f600 İ ß 漢字", "zh", "Ａ"),
        (-11, generate_text("long", 60_000), "en", "books"),
        (2**62, "y" * 100_000, "en", "web"),
        (None, shared_text, "en", "web"),
        (None, generate_text("nameless", 40), None, None),
        (None, None, None, None),
    ]


def make_documents_df(spark, rows, partitions=3, clashing=CONFLICTING_COLUMNS):
    """Build a documents DataFrame with extra ``clashing`` columns. Rows may omit the fields after ``text``."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    for name in clashing:
        table = table.append_column(name, pa.array(["extra"] * len(rows), pa.string()))
    return spark.createDataFrame(table).repartition(partitions)


def to_sorted_tuples(rows, *names):
    """Return rows, or the named columns of a DataFrame, as tuples in a deterministic order."""
    return sorted(
        map(tuple, rows.select(*names).collect() if names else rows), key=repr
    )


def min_id(ids):
    return min((row_id for row_id in ids if row_id is not None), default=None)


def classes(num_nodes, edges):
    """Return the connected component of each node from 0 to ``num_nodes - 1``, as a set of nodes."""
    components = [{node} for node in range(num_nodes)]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return components
