import math
from collections import Counter
from hashlib import sha256
from math import inf, nan

import numpy as np
import pyarrow.parquet as pq
import pytest

from reportloom.llm import jobs, jobs_sql
from reportloom.llm.pivot_search import PivotTable, choose_pivots, pivot_distances
from reportloom.llm.vector_codes import compress_vectors
from tests.compare import assert_rows, query_duckdb
from tests.llm.corpus import to_sorted_tuples
from tests.llm.test_embedding_dedup import SCHEMA, make_embeddings_df


def pairwise_squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def brute_force(rows, codebook_size=256):
    """Run reference product quantization and return (vec_id, code, error, label_error) rows and the codebooks."""
    valid_rows = [
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    valid_rows.sort(key=lambda row: (row[0] is None, row[0], row[1]))
    dims = 4 * math.ceil(max(len(row[1]) for row in valid_rows) / 4)
    points = np.array(
        [
            [math.floor(1024 * x) for x in row[1]] + [0] * (dims - len(row[1]))
            for row in valid_rows
        ]
    )
    codebooks, codes, errors = [], [], 0
    for subvectors in np.hsplit(points, 4):
        codebook = subvectors[:codebook_size].copy()
        for _ in range(4):
            nearest = pairwise_squared_distances(subvectors, codebook).argmin(axis=1)
            for cluster in set(nearest):
                codebook[cluster] = (
                    subvectors[nearest == cluster].sum(axis=0)
                    // (nearest == cluster).sum()
                )
        codebooks.append(codebook)
        codes.append(
            pairwise_squared_distances(subvectors, codebook).argmin(axis=1).tolist()
        )
        errors += pairwise_squared_distances(subvectors, codebook).min(axis=1)
    label_errors = Counter()
    for row, error in zip(valid_rows, errors.tolist()):
        label_errors[row[2]] += error
    encoded = zip(valid_rows, zip(*codes), errors.tolist())
    return [
        (row[0], bytes(code), error, label_errors[row[2]])
        for row, code, error in encoded
    ], np.stack(codebooks)


def assert_matches_brute_force(compressed, rows, codebook_size=256):
    expected, codebooks = brute_force(rows, codebook_size)
    assert to_sorted_tuples(
        compressed.with_label_errors(), "vec_id", "code", "error", "label_error"
    ) == to_sorted_tuples(expected)
    assert np.array_equal(compressed.codebooks, codebooks)


@pytest.mark.parametrize(
    ("dims", "spread", "offset"), [(1, 300, 0), (2, 6, 0), (16, 400, 0), (3, 5, 10**8)]
)
def test_pruning_preserves_nearest_centroid_and_tie_breaking(dims, spread, offset):
    rng = np.random.default_rng(dims)
    points, centroids = (
        rng.integers(-spread, spread, (count, dims)) + offset for count in (3000, 256)
    )
    pivots = np.vstack([choose_pivots(centroids, 7), np.zeros(dims, int)])
    nearest = PivotTable(centroids, pivots).nearest(
        points, pivot_distances(points, pivots)
    )
    exact = pairwise_squared_distances(points, centroids)
    assert np.array_equal(nearest.entries, exact.argmin(axis=1)) and np.array_equal(
        nearest.errors, exact.min(axis=1)
    )


@pytest.mark.parametrize("count", [1, 2, 3, 255, 256])
def test_errors_are_exact_for_points_clustered_far_from_origin(count):
    rng = np.random.default_rng(count)
    points, centroids = (
        rng.integers(-9, 9, (num_rows, 16)) + 10**8 for num_rows in (600, count)
    )
    pivots = choose_pivots(centroids, 4)
    nearest = PivotTable(centroids, pivots).nearest(
        points, pivot_distances(points, pivots)
    )
    exact = pairwise_squared_distances(points, centroids)
    assert np.array_equal(nearest.entries, exact.argmin(axis=1)) and np.array_equal(
        nearest.errors, exact.min(axis=1)
    )


def test_pivots_prune_most_distance_evaluations_for_low_rank_data(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 3)) @ rng.normal(size=(3, 64))
    rows = [(i * 37 % 1511, vector, i % 3) for i, vector in enumerate(vectors.tolist())]
    compressed = compress_vectors(make_embeddings_df(spark, rows))
    assert_matches_brute_force(compressed, rows)
    assert compressed.codes.groupBy().avg("evaluations").first()[0] < 0.05 * 4 * 256


@pytest.mark.parametrize("entries", [3, 256])
def test_edge_case_vectors_match_brute_force(spark, entries):
    rows = [
        (vec_id, vector, 0)
        for vec_id, vector in enumerate([None, [1.0, None], [nan], [inf, 1.0], [-inf]])
    ]
    rows += [(7, [0.5, -0.0001, 0.25, 1.0, -2.0], None)] * 3 + [
        (7, [0.1] * 5, 1),
        (None, [-0.3] * 4, None),
    ]
    rows += [(9, [], 1), (-10, [0.0] * 5, 2), (11, [1000.0, -1000.0], 2)] + [
        (n, [0.1] * 5, 2) for n in range(20, 60)
    ]
    assert_matches_brute_force(
        compress_vectors(make_embeddings_df(spark, rows), entries=entries),
        rows,
        entries,
    )


def test_huge_components_are_clamped(spark):
    rows = [
        (vec_id, [sign * 1e300] * 4, 0) for vec_id, sign in enumerate([1, -1, -1, -1])
    ]
    result = (
        compress_vectors(make_embeddings_df(spark, rows), entries=1, rounds=0)
        .with_label_errors()
        .collect()
    )
    assert sorted(row.error > 2**62 for row in result) == [False, True, True, True]
    assert {row.label_error for row in result} == {None}


@pytest.mark.parametrize("rows", [[], [(1, None, 0)]], ids=["no rows", "no vectors"])
def test_input_without_vectors_produces_empty_output(spark, rows):
    compressed = compress_vectors(make_embeddings_df(spark, rows))
    assert (
        compressed.with_label_errors().collect() == []
        and compressed.codebooks.size == 0
    )


def test_reconstruction_error_matches_reported_error(spark):
    vectors = np.random.default_rng(2).normal(size=(200, 8))
    rows = [(i, vector, 0) for i, vector in enumerate(vectors.tolist())]
    compressed = compress_vectors(
        make_embeddings_df(spark, rows), entries=16, label_col=None
    )
    for vec_id, error, decoded in compressed.codes.select(
        "vec_id", "error", compressed.decoded("code")
    ).collect():
        assert (
            (np.floor(vectors[vec_id] * 1024) - np.array(decoded) * 1024) ** 2
        ).sum() == error


def test_vector_codes_job_matches_brute_force_and_sql(spark, data_dir):
    embeddings = pq.read_table(f"{data_dir}/embeddings.parquet", columns=SCHEMA.names)
    expected, codebooks = brute_force(
        [tuple(row.values()) for row in embeddings.to_pylist()]
    )
    digest = sha256(
        ",".join(str(value) for value in codebooks.flat).encode()
    ).hexdigest()
    result = jobs.vector_codes(spark, data_dir)
    sql_result = query_duckdb(jobs_sql.VECTOR_CODES, data_dir)
    assert_rows(
        result,
        [(vec_id, code.hex(), *errors, digest) for vec_id, code, *errors in expected],
        sql_result,
    )
