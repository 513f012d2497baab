"""Near-duplicate embeddings, by a self-join over a product-quantised inverted index.

Every distinct vector travels whole to one list, its home, where it is a *resident*. To the lists that it probes it
goes as a *visitor*, with nothing but its code. Table lookups give each visitor's distance to each resident and rule
out nearly all pairs. The exact cosine decides the rest: at once if the visitor is at home, and otherwise in a second
pass, which fetches the vectors of those candidates alone. ``embedding_recall`` sets how far a vector probes.

Long lists are cut into tiles of bounded size. A tile returns counts of links and a spanning forest, never pairs.
Where a list is long because of a crowd of near copies, those form a clique, and meet only the vectors outside it.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    exists,
    explode,
    forall,
    inline,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from reportloom.functions.common import alias_columns, column
from reportloom.llm.arrays import ragged_to_list_array, list_array_to_matrix
from reportloom.llm.components import (
    connected_components,
    label_local_components,
    with_roots,
    with_component_ids,
)
from reportloom.llm.embedding_cliques import find_cliques
from reportloom.llm.embedding_recall import SearchParams, calibrated
from reportloom.llm.product_quantizer import ProductQuantizer, cosine_similarities
from reportloom.llm.rows import (
    Materializer,
    block_indices,
    count_blocks,
    materialize_with_row_ids,
    scratch_space,
    broadcast_if_small,
    stored,
)
from reportloom.llm.sieve import Sieve
from reportloom.llm.words import Texts

MIN_RECALL = 0.95
MAX_SAMPLE = 16_384
MAX_QUERIES = 4_096
VECTORS_PER_LIST = 512
VECTORS_PER_BLOCK = 2048

_VECTORS_PER_BATCH = 1024
# A vector may have to probe every list, so the more lists there are, the fewer vectors are coded together.
_PROBES_PER_BATCH = 1 << 22
# Codes are small, so a block holds this many times as many visitors as residents.
_QUERIES_PER_INDEXED_VECTOR = 16
# Vectors this many times the longest link apart may still be of one crowd, which must not be split over many lists.
_DENSE_CLUSTER_WIDTH = 1.5
# Recall is measured first on the vectors whose id is a multiple of this.
_QUERY_SPACING = 100
# Vectors meet only within one of these. A space is a hash of a group and a number of dimensions.
_CELL_KEYS = ["space", "list"]
_TILE_KEYS = [*_CELL_KEYS, "resident_block", "visitor_block"]
# A row has either a node's links, or the tile and role in which its vector is still needed.
_TILE_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(("node", "other", "links", *_CELL_KEYS), pa.int64())
    | {
        "resident_block": pa.int32(),
        "visitor_block": pa.int32(),
        "is_resident": pa.bool_(),
    }
)


def embedding_near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.98,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    group_col: str | None = "label",
    min_recall: float = MIN_RECALL,
    max_sample: int = MAX_SAMPLE,
    max_queries: int = MAX_QUERIES,
    vectors_per_list: int = VECTORS_PER_LIST,
    vectors_per_block: int = VECTORS_PER_BLOCK,
) -> DataFrame:
    """Per row: ``vec_id``, ``n_links``, ``component_id`` (the smallest id that links lead to) and ``kept``.

    Two rows are linked if their groups are equal and not null, their vectors are equally long, and their cosine
    is at least ``threshold``. Without ``group_col``, all rows are one group. Vectors that are null, empty, zero,
    or hold anything null or not finite, have no links. Repeated rows are linked with each other, and agree in
    ``kept``, which says that a row has its component's id. Null ids come last.

    The codebooks are fitted to at most ``max_sample`` vectors; all are indexed and searched. Up to ``max_queries``
    vectors, first those with an id divisible by 100, are compared with all others by brute force, and the search is
    widened until it finds ``min_recall`` of their links. At 1 it provably misses no link at all, but in hundreds of
    dimensions then probes most lists. No false link is made at any setting.
    """
    if not (-1 <= threshold <= 1 and 0 < min_recall <= 1):
        raise ValueError(
            "a cosine lies between -1 and 1, and a recall above 0 and at most 1"
        )
    group = column(group_col) if group_col else lit(0)
    vector = column(vector_col)
    digest = struct(*(xxhash64(lit(seed), group, vector) for seed in (0, 1)))
    is_usable = group.isNotNull() & _is_valid_vector(vector)
    hashes = {
        "digest": when(is_usable, digest),
        "space": xxhash64(group, F.size(vector)),
    }
    given = vectors.select(
        alias_columns(
            {"vec_id": column(id_col).cast("long"), **hashes, "vector": vector}
        )
    )
    rows = materialize_with_row_ids(given.drop("vector"))

    is_query = bool_or(col("vec_id") % _QUERY_SPACING == 0).alias("is_query")
    copies = rows.dropna(subset="digest").groupBy("digest", "space")
    distinct = stored(
        copies.agg(F.min("row").alias("node"), F.count("*").alias("copies"), is_query)
    )
    largest_group = distinct.groupBy("space").count().agg(F.max("count")).first()[0]
    found = rows.selectExpr("row AS node", "row AS other", "row AS links").limit(0)
    if largest_group:
        with scratch_space(vectors.sparkSession) as hold:
            with scratch_space(vectors.sparkSession) as hold_briefly:
                one_each = (
                    given.select("digest", "vector")
                    .dropna(subset="digest")
                    .dropDuplicates(["digest"])
                )
                nodes = hold_briefly(one_each.join(distinct, "digest"))
                crowd_width = _DENSE_CLUSTER_WIDTH * math.sqrt(2 - 2 * threshold)
                sample = _first(nodes, max_sample)["vector"]
                search = SearchParams(
                    ProductQuantizer.fit(
                        sample, largest_group // vectors_per_list, crowd_width
                    ),
                    threshold,
                )
                if min_recall < 1:
                    search = calibrated(
                        search,
                        nodes,
                        _first(nodes, max_queries, desc("is_query")),
                        min_recall,
                    )
                coded = hold(_encode_nodes(nodes.drop("digest", "is_query"), search))
            found = stored(_find_links(coded, search, vectors_per_block, hold))

    linked = (
        rows.join(distinct.select("digest", "node", "copies"), "digest", "left")
        .select("vec_id", coalesce("node", "row").alias("node"), "copies")
        .join(
            stored(found.groupBy("node").agg(F.sum("links").alias("links"))),
            "node",
            "left",
        )
        .fillna({"copies": 1, "links": 0})
    )
    named = with_component_ids(
        with_roots(linked, connected_components(found)), "vec_id"
    )
    return named.select(
        "vec_id",
        (col("links") + col("copies") - 1).alias("n_links"),
        "component_id",
        "kept",
    )


def _is_valid_vector(vector: Column) -> Column:
    # NaN is above infinity, and a null component makes the result null.
    return forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )


def _first(nodes: DataFrame, count: int, *order: Column) -> pa.Table:
    """The first nodes in the given order, and then in a random but fixed one. No other vector leaves its task."""
    lot = xxhash64("digest")
    chosen = nodes.orderBy(*order, lot).limit(count).select("node", lot.alias("lot"))
    return (
        nodes.select("node", "space", "vector")
        .join(broadcast(chosen), "node")
        .toArrow()
        .sort_by("lot")
    )


def _encode_nodes(nodes: DataFrame, search: SearchParams) -> DataFrame:
    """``nodes`` with their ``home``, the ``lists`` that they probe, and their ``code``."""
    index = search.index
    at_once = min(math.ceil(_PROBES_PER_BATCH / index.list_count), _VECTORS_PER_BATCH)

    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (
            batch.slice(start, at_once)
            for batch in batches
            for start in range(0, len(batch), at_once)
        ):
            points = index.points(part["vector"])
            homes, lists, bounds = index.lists_to_probe(points, search.probing_reach)
            codes = index.encode(points, homes)
            packed = Texts(
                codes.view(np.uint8), np.arange(len(codes) + 1) * codes.itemsize
            ).to_arrow()
            added = [
                pa.array(homes),
                ragged_to_list_array(lists, bounds),
                packed.cast(pa.binary()),
            ]
            yield pa.record_batch(
                [*part.columns, *added], [*part.schema.names, "home", "lists", "code"]
            )

    return nodes.mapInArrow(
        code, f"{nodes.schema.toDDL()}, home long, lists array<long>, code binary"
    )


def _find_links(
    coded: DataFrame, search: SearchParams, block_size: int, hold: Materializer
) -> DataFrame:
    """Rows of a ``node``, an ``other`` that its links lead to, and how many rows those ``links`` reach."""

    def compared(rows: DataFrame) -> DataFrame:
        return rows.groupBy(_TILE_KEYS).applyInArrow(
            lambda tile: _compare_tile(tile, search),
            from_arrow_schema(_TILE_RESULT_SCHEMA),
        )

    cliques = _cliques_in_long_lists(coded, search.threshold, block_size)
    coded = coded.join(cliques.drop("links"), "node", "left")
    by_codes = hold(compared(_build_tiles(coded, block_size)))
    needed = hold(
        by_codes.dropna(subset="is_resident").select("node", "is_resident", *_TILE_KEYS)
    )
    fetched = (
        Sieve.of(needed, "node")
        .possible(coded)
        .select("node", "clique", "copies", "vector", "code")
    )
    both = by_codes.union(compared(fetched.join(needed, "node")))
    return both.dropna(subset="links").select("node", "other", "links").union(cliques)


def _explode_probes(coded: DataFrame) -> DataFrame:
    """A vector visits every ``list`` that it probes, its home included."""
    return coded.withColumn("list", explode("lists")).withColumn(
        "is_home", col("list") == col("home")
    )


def _cliques_in_long_lists(
    coded: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """A list of several blocks is taken for a crowd, of which its first block is typical."""
    blocks = count_blocks(F.count("*"), block_size).alias("blocks")
    lengths = coded.groupBy("space", col("home").alias("list")).agg(
        F.min("node").alias("crowd"), blocks
    )
    long_lists = stored(lengths.where("blocks > 1"))
    if long_lists.isEmpty():
        return coded.selectExpr("node", "node AS clique", "0L AS links").limit(0)
    crowd = struct(
        "crowd",
        (col("is_home") & (_assign_block(col("blocks")) == 0)).alias("is_typical"),
    )
    near = stored(
        _explode_probes(coded)
        .join(long_lists, _CELL_KEYS)
        .groupBy("node")
        .agg(collect_list(crowd).alias("crowds"))
    )
    fetched = Sieve.of(near, "node").possible(coded).join(near, "node")
    return find_cliques(
        fetched.select("node", "copies", "vector", inline("crowds")),
        col("is_typical"),
        threshold,
    )


def _build_tiles(coded: DataFrame, block_size: int) -> DataFrame:
    """Each block of a list's residents beside each block of its visitors, unless both are of its largest clique.

    That clique, the list's core, has blocks of its own, which are numbered after the others.
    """
    sizes = {
        "resident": block_size,
        "visitor": block_size * _QUERIES_PER_INDEXED_VECTOR,
    }
    counts = F.count("*").alias("visitor"), count_if("is_home").alias("resident")
    core = F.max(when(isnotnull("clique"), struct("visitor", "resident", "clique")))
    layout, usual = {"core": core["clique"]}, {}
    for role, size in sizes.items():
        layout[f"{role}_core_blocks"] = count_blocks(zeroifnull(core[role]), size)
        layout[f"{role}_blocks"] = count_blocks(
            F.sum(role) - zeroifnull(core[role]), size
        )
        usual |= {f"{role}_core_blocks": 0, f"{role}_blocks": 1}
    layouts = (
        _explode_probes(coded)
        .groupBy(*_CELL_KEYS, "clique")
        .agg(*counts)
        .groupBy(_CELL_KEYS)
        .agg(*alias_columns(layout))
    )
    unusual = stored(
        layouts.where("core IS NOT NULL OR resident_blocks > 1 OR visitor_blocks > 1")
    )
    in_core = col("clique") == col("core")

    def in_tiles(rows: DataFrame, role: str, other: str, *needed: str) -> DataFrame:
        blocks = col(f"{role}_blocks")
        core_blocks = col(f"{role}_core_blocks")
        block = when(in_core, blocks + _assign_block(core_blocks)).otherwise(
            _assign_block(blocks)
        )
        to_meet = col(f"{other}_blocks") + when(in_core, 0).otherwise(
            col(f"{other}_core_blocks")
        )
        tile = {
            f"{role}_block": block,
            f"{other}_block": explode(block_indices("to_meet")),
        }
        laid_out = rows.join(broadcast_if_small(unusual), _CELL_KEYS, "left").fillna(
            usual
        )
        meeting = laid_out.withColumns(
            {"to_meet": to_meet, "is_resident": lit(role == "resident")}
        )
        return meeting.where("to_meet > 0").select(
            *_CELL_KEYS, *alias_columns(tile), "is_resident", "node", "clique", *needed
        )

    residents = in_tiles(
        coded.withColumn("list", col("home")), "resident", "visitor", "copies", "vector"
    )
    return residents.unionByName(
        in_tiles(_explode_probes(coded), "visitor", "resident", "code"),
        allowMissingColumns=True,
    )


def _assign_block(blocks: Column) -> Column:
    return pmod(F.hash("node"), blocks)


def _compare_tile(tile: pa.Table, search: SearchParams) -> pa.Table:
    """The links among a tile's candidates whose vectors are at hand, and the nodes of all its other candidates."""
    residents = tile.filter(tile["is_resident"])
    visitors = tile.filter(pc.invert(tile["is_resident"]))
    if not residents:
        return _TILE_RESULT_SCHEMA.empty_table()
    points = search.index.points(residents["vector"])
    cliques = _get_clique_ids(residents)
    found = [_TILE_RESULT_SCHEMA.empty_table()]
    is_needed = np.zeros(len(residents), bool)
    for start in range(0, len(visitors), _VECTORS_PER_BATCH):
        some = _with_vectors(visitors.slice(start, _VECTORS_PER_BATCH), residents)
        codes = Texts.of(some["code"].combine_chunks()).data.view(
            search.index.code_type
        )
        is_candidate = search.candidates(codes, points) & (
            _get_clique_ids(some)[:, None] != cliques
        )
        has_vector = np.asarray(some["vector"].is_valid())
        has_candidate = is_candidate.any(axis=1)
        is_needed |= is_candidate[~has_vector].any(axis=0)
        found.append(
            some.select(["node", "is_resident", *_TILE_KEYS]).filter(
                has_candidate & ~has_vector
            )
        )
        if (ready := has_candidate & has_vector).any():
            found.append(
                _rerank_candidates(
                    some.filter(ready),
                    codes["home"][ready],
                    residents,
                    is_candidate[ready],
                    search,
                )
            )
    found.append(
        residents.select(["node", "is_resident", *_TILE_KEYS]).filter(is_needed)
    )
    return pa.concat_tables(found, promote_options="default")


def _get_clique_ids(rows: pa.Table) -> np.ndarray:
    return np.asarray(pc.coalesce(rows["clique"], rows["node"]))


def _with_vectors(visitors: pa.Table, residents: pa.Table) -> pa.Table:
    """A visitor that is among the residents finds its vector there."""
    at_home = residents.select(["vector", "copies"]).take(
        pc.index_in(visitors["node"], residents["node"])
    )
    for name in at_home.column_names:
        visitors = visitors.drop_columns(name).append_column(
            name, pc.coalesce(visitors[name], at_home[name])
        )
    return visitors


def _rerank_candidates(
    visitors: pa.Table,
    homes: np.ndarray,
    residents: pa.Table,
    is_candidate: np.ndarray,
    search: SearchParams,
) -> pa.Table:
    """For each row with links by the exact cosine: its ``node``, an ``other`` that they lead to, and the rows reached.

    A pair may meet twice. The meeting that is surest to happen counts: the one nearer to the border between their
    homes visits, or else the smaller node.
    """
    index = search.index
    is_near = is_candidate.any(axis=0)
    residents = residents.filter(is_near)
    here, visitor_nodes, resident_nodes = map(
        np.asarray, (residents["list"], visitors["node"], residents["node"])
    )
    of_visitor = index.detours(index.points(visitors["vector"]), homes, here[:1])
    of_resident = index.detours(index.points(residents["vector"]), here, homes).T
    counts = (of_visitor < of_resident) | (
        (of_visitor == of_resident) & (visitor_nodes[:, None] < resident_nodes)
    )
    is_close = (
        cosine_similarities(
            list_array_to_matrix(visitors["vector"]),
            list_array_to_matrix(residents["vector"]),
        )
        >= search.threshold
    )
    is_link = is_candidate[:, is_near] & counts & is_close

    nodes, (visitor, resident) = np.concatenate(
        [visitor_nodes, resident_nodes]
    ), np.nonzero(is_link)
    others = nodes[
        label_local_components(len(nodes), visitor, len(visitors) + resident)
    ]
    links = np.concatenate(
        [
            is_link @ np.asarray(residents["copies"]),
            np.asarray(visitors["copies"]) @ is_link,
        ]
    )
    return pa.table({"node": nodes, "other": others, "links": links}).filter(links > 0)
