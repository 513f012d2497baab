from math import inf, nan

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reportloom.llm import embedding_dedup, jobs
from reportloom.llm.arrays import matrix_to_list_array
from reportloom.llm.embedding_dedup import embedding_near_duplicates
from reportloom.llm.embedding_recall import calibrated
from reportloom.llm.product_quantizer import ProductQuantizer
from tests.llm.corpus import classes, min_id, to_sorted_tuples

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def make_embeddings_df(spark, rows):
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    )
    return df.withColumns(
        {name: df.label for name in ("row", "node", "group", "kept", "vector")}
    ).repartition(3)


def brute_force(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    cluster_ids = [
        min_id(ids[list(component)].tolist())
        for component in classes(len(rows), np.argwhere(adjacency).tolist())
    ]
    degrees = (adjacency.sum(axis=1) - 1).tolist()
    return to_sorted_tuples(
        (row[0], degree, cluster_id, row[0] == cluster_id)
        for row, degree, cluster_id in zip(rows, degrees, cluster_ids)
    )


def make_vectors_at_cosine(rng, vectors, cosines):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    return unit_vectors * cosines + orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    ) * np.sqrt(1 - cosines**2)


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(2000, 64))
    neighbors = make_vectors_at_cosine(
        rng, base_vectors, np.resize([0.980001, 0.979999], (2000, 1))
    )
    rows = [
        (i, vector, 0)
        for i, vector in enumerate(np.vstack([base_vectors, neighbors]).tolist())
    ]
    result_df = embedding_near_duplicates(
        make_embeddings_df(spark, rows), vectors_per_list=4
    )
    actual = {row.vec_id for row in result_df.collect() if row.n_links}
    expected = {row[0] for row in brute_force(rows) if row[1]}
    assert actual <= expected and len(actual) >= 0.99 * len(expected) > 0


def test_dense_cluster_spanning_many_tiles_counts_each_pair_once(spark):
    rng = np.random.default_rng(2)
    cluster = make_vectors_at_cosine(
        rng, np.tile(rng.normal(size=30), (400, 1)), rng.uniform(0.98, 1, (400, 1))
    )
    vectors = np.vstack(
        [cluster, cluster[:5].repeat(30, axis=0), rng.normal(size=(600, 30))]
    ).tolist()
    rows = [(i * 37 % 2003, vector, i % 2) for i, vector in enumerate(vectors)]
    result_df = embedding_near_duplicates(
        make_embeddings_df(spark, rows),
        min_recall=1,
        vectors_per_list=100,
        vectors_per_block=10,
    )
    assert to_sorted_tuples(result_df.collect()) == brute_force(rows)


@pytest.mark.parametrize("closeness", [0.999, 0.992], ids=["tight", "loose"])
def test_full_recall_when_one_cluster_holds_a_third_of_vectors(spark, closeness):
    rng = np.random.default_rng(3)
    cosines = np.vstack(
        [np.full((1400, 1), closeness), rng.uniform(0.97, 0.99, (100, 1))]
    )
    cluster = make_vectors_at_cosine(
        rng, np.tile(rng.normal(size=64), (1500, 1)), cosines
    )
    vectors = np.vstack(
        [cluster, cluster[:3].repeat(2, axis=0), rng.normal(size=(3000, 64))]
    ).tolist()
    rows = [(i, vector, 0) for i, vector in enumerate(vectors)]
    result_df = embedding_near_duplicates(
        make_embeddings_df(spark, rows),
        min_recall=1,
        vectors_per_list=2,
        vectors_per_block=200,
    )
    assert to_sorted_tuples(result_df.collect()) == brute_force(rows)


def make_broad_cluster_vectors(num_pairs, dims=64):
    """Generate near-duplicate pairs (cosine about 0.90 to 0.94 between pairs), then twice as many unrelated vectors."""
    rng = np.random.default_rng(4)
    cluster = make_vectors_at_cosine(
        rng,
        np.tile(rng.normal(size=dims), (num_pairs, 1)),
        np.full((num_pairs, 1), 0.965),
    )
    neighbors = make_vectors_at_cosine(rng, cluster, np.full((num_pairs, 1), 0.980001))
    return np.vstack([cluster, neighbors, rng.normal(size=(4 * num_pairs, dims))])


def test_full_recall_for_broad_cluster_spanning_many_inverted_lists(spark):
    rows = [
        (i, vector, 0)
        for i, vector in enumerate(make_broad_cluster_vectors(400).tolist())
    ]
    actual = embedding_near_duplicates(
        make_embeddings_df(spark, rows), min_recall=1, vectors_per_list=1
    ).collect()
    expected = brute_force(rows)
    assert sum(row.n_links for row in actual) == sum(row[1] for row in expected)
    assert to_sorted_tuples(actual) == expected


def make_low_rank_vectors(num_vectors, dims):
    """Generate vectors in a 4-D subspace, so neighbor edges are far from orthogonal to the inverted list boundaries."""
    rng = np.random.default_rng(6)
    return (
        rng.normal(size=(num_vectors, 4))
        @ np.linalg.qr(rng.normal(size=(dims, 4)))[0].T
    )


@pytest.mark.parametrize(
    "vectors",
    [
        make_broad_cluster_vectors(400),
        make_broad_cluster_vectors(400, 384),
        make_low_rank_vectors(2000, 384),
    ],
    ids=["64", "384", "sheet"],
)
def test_calibration_widens_search_to_reach_target_recall(spark, monkeypatch, vectors):
    searches = []

    def calibration_spy(*args):
        searches.append(calibrated(*args))
        return searches[0]

    monkeypatch.setattr(embedding_dedup, "calibrated", calibration_spy)
    rows = [(i, vector, 0) for i, vector in enumerate(vectors.tolist())]
    result_df = embedding_near_duplicates(
        make_embeddings_df(spark, rows), max_queries=600, vectors_per_list=8
    )
    actual, expected = (
        {row[0]: row[1] for row in output}
        for output in (result_df.collect(), brute_force(rows))
    )
    assert all(actual[vec_id] <= degree for vec_id, degree in expected.items())
    assert sum(actual.values()) >= 0.92 * sum(expected.values()) > 0
    assert searches[0].alignment < 0.8


def test_probes_cover_neighbors_in_cluster_spanning_thousands_of_lists():
    vectors = make_broad_cluster_vectors(2000)
    index = ProductQuantizer.fit(
        matrix_to_list_array(np.random.default_rng(5).permutation(vectors)), 50_000, 0.3
    )
    nonempty_lists = set()
    for pair in (
        index.points(matrix_to_list_array(vectors[:4000]))
        .reshape(2, 2000, -1)
        .swapaxes(0, 1)
    ):
        assigned_lists, probe_lists, offsets = index.lists_to_probe(pair, 0.2)
        query_idx = (
            index.detours(pair, assigned_lists, assigned_lists[::-1])
            .diagonal()
            .argmin()
        )
        assert (
            assigned_lists[1 - query_idx]
            in probe_lists[offsets[query_idx] : offsets[query_idx + 1]]
        )
        nonempty_lists.update(assigned_lists.tolist())
    assert len(nonempty_lists) > 2000


def test_edge_case_vectors(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [inf, 1.0]]
    rows = [
        (1, [3.0, 4.0], 0),
        (1, [3.0, 4.0], 0),
        (2, [3e300, 4e300], 0),
        (None, [3e-300, 4e-300], 0),
    ]
    singletons = [(3, [3.0, 4.0], 1), (4, [3.0, 4.0], None), (5, [3.0, 4.0], None)]
    singletons += [(6, [3.0, 4.0, 0.0], 0), (7, [-3.0, -4.0], 0)]
    singletons += [(i, vector, 0) for i, vector in enumerate(invalid_vectors * 2, 10)]
    high_dim_rows = [(8, [1.0] * 99, 0), (9, [2.0] * 99, 0)]
    assert to_sorted_tuples(
        embedding_near_duplicates(
            make_embeddings_df(spark, rows + singletons + high_dim_rows)
        ).collect()
    ) == to_sorted_tuples(
        [
            (1, 3, 1, True),
            (1, 3, 1, True),
            (2, 3, 1, False),
            (None, 3, 1, False),
            (8, 1, 8, True),
            (9, 1, 8, False),
        ]
        + [(row[0], 0, row[0], True) for row in singletons]
    )


@pytest.mark.parametrize("rows", [[], [(1, None, 0)]], ids=["no rows", "no vectors"])
def test_no_indexable_vectors(spark, rows):
    assert to_sorted_tuples(
        embedding_near_duplicates(make_embeddings_df(spark, rows)).collect()
    ) == [(1, 0, 1, True)] * len(rows)


def test_job_matches_brute_force(spark, data_dir):
    embeddings = pq.read_table(f"{data_dir}/embeddings.parquet", columns=SCHEMA.names)
    rows = [tuple(row.values()) for row in embeddings.to_pylist()]
    assert to_sorted_tuples(
        jobs.embedding_dedup(spark, data_dir).collect()
    ) == brute_force(rows)
