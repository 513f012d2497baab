"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), trained and scored with joins.

The recursion is ``p(w | h) = (count(hw) - discount) / count(h) + backoff(h) * p(w | h without its first word)``.
Its logarithm expands into a sum of the unknown-word log probability, ``log backoff(h)`` for every known context,
and every known n-gram's *gain*, the log ratio of its probability to its backoff probability. Gain and backoff are
stored under each n-gram's key, so scoring a document takes one inner join of its n-grams with that table, and a sum.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    element_at,
    least,
    lit,
    log,
    shiftleft,
    shiftrightunsigned,
)

from reportloom.functions.common import alias_columns
from reportloom.llm.arrays import slice_batches
from reportloom.llm.rows import (
    Materializer,
    freeing_shuffles,
    materialize_with_row_ids,
    scratch_space,
    stored,
    doc_text_column,
)
from reportloom.llm.weight_table import (
    MAX_SLOTS,
    PARTIAL_SUMS_SCHEMA,
    WeightTable,
    partial_sums,
)
from reportloom.llm.words import CONTEXT_ROTATION, Words, ngram_keys

_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class KneserNeyModel:
    order: int
    unknown: float
    weights: WeightTable

    def log_probabilities(self, texts: DataFrame) -> DataFrame:
        """Score ``texts``, replacing the ``text`` column with ``n_tokens`` and ``log_prob`` (natural log).

        ``text`` must be non-null. Tokens are the words, with A-Z lowercased, plus an end-of-text token, so even an
        empty text has one token.
        """
        schema = (
            f"{texts.drop('text').schema.toDDL()}, n_tokens long, {PARTIAL_SUMS_SCHEMA}"
        )
        partial_scores = texts.mapInArrow(
            partial(_score_batches, order=self.order, summary=self.weights.summary),
            schema,
        )
        log_prob = col("weight") + col("n_tokens") * math.log(self.unknown)
        scores = self.weights.completed(materialize_with_row_ids(partial_scores))
        return scores.withColumn("log_prob", log_prob).drop("weight", "hits", "row")


def train_kneser_ney(
    documents: DataFrame,
    order: int = 3,
    text_col: str = "text",
    max_slots: int = MAX_SLOTS,
) -> KneserNeyModel:
    """Fit an unpruned model to every row of ``documents``. With empty input, every token gets probability 1."""
    with scratch_space(documents.sparkSession) as materialize:
        unknown_prob, weights = _estimate_weights(
            _adjusted_counts(
                documents.select(doc_text_column(text_col)), order, materialize
            ),
            materialize,
        )
        weights = stored(weights)
    with freeing_shuffles(documents.sparkSession):
        return KneserNeyModel(order, unknown_prob, WeightTable.of(weights, max_slots))


def discounts(count_of_counts: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2, and 3 or more from the number of n-grams with each count from 1 to 4.

    Falls back to fixed values if the data is too sparse for a valid estimate.
    """
    if not all(map(count_of_counts.get, (1, 2, 3, 4))):
        return _FALLBACK_DISCOUNTS
    ratio = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
    estimates = tuple(
        count
        - (count + 1) * ratio * count_of_counts[count + 1] / count_of_counts[count]
        for count in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS


def _estimate_weights(
    counts_by_order: list[DataFrame], materialize: Materializer
) -> tuple[float, DataFrame]:
    """Return the unknown-word probability and the table of n-gram weights."""
    histogram = (
        _union(counts_by_order)
        .groupBy("n", least("count", lit(5)))
        .agg(F.count("*"), F.sum("count"))
        .collect()
    )
    count_of_counts: dict[int, dict[int, int]] = defaultdict(dict)
    for n, count, num_ngrams, _ in histogram:
        count_of_counts[n][count] = num_ngrams

    def discount_column(n: int) -> Column:
        return element_at(
            lit(list(discounts(count_of_counts[n]))), least("count", lit(3)).cast("int")
        )

    # Redistribute the discounted unigram mass uniformly over the vocabulary plus one unknown word.
    unigram_total = sum(count_sum for n, _, _, count_sum in histogram if n == 1)
    discounted_mass = sum(
        discounts(count_of_counts[1])[min(count, 3) - 1] * num_words
        for count, num_words in count_of_counts[1].items()
    )
    unknown_prob = (
        discounted_mass / unigram_total / (sum(count_of_counts[1].values()) + 1)
        if unigram_total
        else 1.0
    )

    lower_order = _interpolate(
        counts_by_order[0].withColumn("total", lit(unigram_total)),
        discount_column(1),
        lit(unknown_prob),
    )
    terms = [lower_order.drop("p")]
    for n, ngram_counts in enumerate(counts_by_order[1:], 2):
        backoff = F.sum(discount_column(n)) / F.sum("count")
        contexts = materialize(
            ngram_counts.groupBy("context").agg(
                F.sum("count").alias("total"), backoff.alias("backoff")
            )
        )
        joined = ngram_counts.join(contexts, "context").join(
            lower_order.select(col("key").alias("suffix"), "p"), "suffix"
        )
        lower_order = materialize(
            _interpolate(joined, discount_column(n), col("backoff") * col("p"))
        )
        terms += [
            lower_order.drop("p"),
            contexts.select("context", log("backoff"), lit(0.0)),
        ]
    return unknown_prob, _union(terms).groupBy("key").agg(
        F.sum("weight").alias("weight"), F.max("heat").alias("heat")
    )


def _adjusted_counts(
    texts: DataFrame, order: int, materialize: Materializer
) -> list[DataFrame]:
    """Return n-gram counts by ascending order: raw counts for the highest order, continuation counts for the rest."""
    names = [f"key{n}" for n in range(1, order + 1)]
    ngrams = texts.mapInArrow(
        partial(_ngrams, names=names), ", ".join(f"{name} long" for name in names)
    )
    counts_by_order = []
    for n in range(order, 0, -1):
        ngrams = materialize(ngrams.groupBy(*names[:n]).count())
        key = col(names[n - 1])
        suffix = col(names[max(n - 2, 0)])
        rotated_context = key.bitwiseXOR(col(names[0]))
        context = shiftrightunsigned(rotated_context, CONTEXT_ROTATION).bitwiseOR(
            shiftleft(rotated_context, 64 - CONTEXT_ROTATION)
        )
        columns = {"n": lit(n), "key": key, "context": context, "suffix": suffix}
        counts_by_order.append(ngrams.select(*alias_columns(columns), "count"))
    return counts_by_order[::-1]


def _interpolate(
    ngrams: DataFrame, discount: Column, backoff_prob: Column
) -> DataFrame:
    p = (col("count") - discount) / col("total") + backoff_prob
    return ngrams.select(
        "key",
        log(p / backoff_prob).alias("weight"),
        (p * col("total")).alias("heat"),
        p.alias("p"),
    )


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.union(right), dfs)


def _ngrams(
    batches: Iterable[pa.RecordBatch], names: list[str]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        tokens, offsets = Words.of(batch["text"]).marked()
        keys = np.delete(ngram_keys(tokens, offsets, len(names)), offsets[:-1], axis=1)
        yield pa.record_batch(list(keys.view(np.int64)), names)


def _score_batches(
    batches: Iterable[pa.RecordBatch], order: int, summary: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        tokens, offsets = Words.of(batch["text"]).marked()
        sums = partial_sums(
            summary.value, ngram_keys(tokens, offsets, order).T.ravel(), order * offsets
        )
        passthrough_columns = {
            name: batch[name] for name in batch.schema.names if name != "text"
        }
        yield pa.record_batch(
            {**passthrough_columns, "n_tokens": np.diff(offsets) - 1, **sums}
        )
