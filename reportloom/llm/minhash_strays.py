"""Compare a large bundle's *strays* (documents outside its largest component) with all its other documents.

Pages generated from one template may all fall just below the similarity threshold, which forces an all-pairs
comparison. To keep this cheap, tiles contain no text. The first pass counts collisions using one byte per signature
coordinate. Texts are then fetched once for documents with enough collisions and reduced to what an exact intersection
needs: a bitmap of the bundle's common shingles, and a list of the remaining shingles shared with another document.
The second pass verifies the candidates on these reduced sets.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    explode,
    ifnull,
    length,
    lit,
    pmod,
    size,
    when,
)

from reportloom.llm.arrays import (
    sizes_to_offsets,
    list_array_to_ragged,
    slice_batches,
    offsets_to_row_indices,
    mix64,
    ragged_to_list_array,
)
from reportloom.llm.minhash_tiles import MinHash
from reportloom.llm.rows import (
    Materializer,
    block_indices,
    count_blocks,
    scratch_space,
    stored,
)
from reportloom.llm.sieve import Sieve
from reportloom.llm.words import Texts, Words

# Fixed overhead per row, measured in shingles, which caps the number of rows per block.
_ROW_LOAD = 50
# A shingle is included in the bitmap if it occurs in at least this fraction of a bundle's sampled documents.
_COMMON_SHINGLE_FRACTION = 1 / 16
_MEMBER_KEYS = ["bundle", "node"]


def find_deferred_links(
    members: DataFrame, texts_df: DataFrame, minhash: MinHash, block_load: int
) -> DataFrame:
    """Return materialized (``node``, ``other``) edges between roots that connect strays to their near-duplicates.

    ``members`` has one row per ``bundle`` and ``node``, with its ``root``, ``n_shingles``, shared ``tokens`` and
    ``is_stray`` flag. ``texts_df`` has each node's ``text``.
    """

    @arrow_udf("binary")
    def compress_signatures(nodes: pa.Array, tokens: pa.Array) -> pa.Array:
        return pa.array(
            list(map(bytes, mix64(minhash.signatures(nodes, tokens)).astype(np.uint8))),
            pa.binary(),
        )

    with scratch_space(members.sparkSession) as materialize:
        member_cols = *_MEMBER_KEYS, "root", "is_stray", "n_shingles"
        signatures_df = materialize(
            members.select(
                *member_cols, compress_signatures("node", "tokens").alias("signature")
            )
        )
        candidate_keys_df = _per_tile(
            signatures_df,
            lit(0),
            block_load,
            partial(_find_candidate_members, minhash),
            "bundle long, node long",
        )
        candidates_df = materialize(
            signatures_df.join(candidate_keys_df.distinct(), _MEMBER_KEYS)
        )
        if candidates_df.isEmpty():
            return members.sparkSession.createDataFrame([], "node long, other long")
        reduced_sets_df = materialize(
            candidates_df.join(
                _build_reduced_sets(
                    candidates_df, texts_df, minhash, block_load, materialize
                ),
                _MEMBER_KEYS,
            )
        )
        load = size("rest") + length("bits") / 8
        return stored(
            _per_tile(
                reduced_sets_df,
                load,
                block_load,
                partial(_verify_candidates, minhash),
                "node long, other long",
            )
        )


class TileComparison:
    """Compares a tile's ``strays`` with its ``others``.

    A pair of strays is compared only once, from the one with the higher node ID.
    """

    def __init__(self, tile: pa.Table, minhash: MinHash) -> None:
        self.strays = tile.filter(tile["is_visiting"])
        others = tile.filter(pc.invert(tile["is_visiting"]))
        self.others = others.sort_by([("is_stray", "ascending"), ("node", "ascending")])
        self._min_matches = minhash.min_matches

    def candidates(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each stray's index with the indices of the ``others`` that match it in enough coordinates, if any."""
        if not (self.strays and self.others):
            return
        by_coordinate = _to_byte_matrix(self.others["signature"]).T.copy()
        sort_keys = np.where(self.others["is_stray"], self.others["node"], -1)
        ends = sort_keys.searchsorted(self.strays["node"])
        for stray_index, (signature, end) in enumerate(
            zip(_to_byte_matrix(self.strays["signature"]), ends)
        ):
            match_counts = (
                (by_coordinate[:, :end] == signature[:, None])
                .view(np.uint8)
                .sum(axis=0, dtype=np.uint16)
            )
            if len(
                candidate_indices := np.flatnonzero(match_counts >= self._min_matches)
            ):
                yield stray_index, candidate_indices


def _per_tile(
    rows: DataFrame, load: Column, block_load: int, work: Callable, schema: str
) -> DataFrame:
    """Apply ``work`` to each tile in the cross product of a bundle's row blocks and its stray blocks."""
    load_by_axis = {
        "across": load + _ROW_LOAD,
        "down": when(col("is_stray"), load + _ROW_LOAD),
    }
    block_counts = (
        count_blocks(F.sum(axis_load), block_load).alias(f"blocks_{axis}")
        for axis, axis_load in load_by_axis.items()
    )
    sized_df = rows.join(stored(rows.groupBy("bundle").agg(*block_counts)), "bundle")

    def assign_tiles(df: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        block_id = pmod(F.hash(*_MEMBER_KEYS), col(f"blocks_{hash_axis}")).alias(
            hash_axis
        )
        assigned_df = df.select(
            *rows.columns,
            block_id,
            explode(block_indices(f"blocks_{replicate_axis}")).alias(replicate_axis),
        )
        return assigned_df.withColumn("is_visiting", lit(hash_axis == "down"))

    tiles_df = assign_tiles(sized_df, "across", "down").unionByName(
        assign_tiles(sized_df.where("is_stray"), "down", "across")
    )
    return tiles_df.groupBy("bundle", "across", "down").applyInArrow(
        lambda tile: work(tile), schema
    )


def _find_candidate_members(minhash: MinHash, tile: pa.Table) -> pa.Table:
    """Return the keys of members in any candidate pair that spans two components."""
    comparison = TileComparison(tile, minhash)
    stray_roots = np.asarray(comparison.strays["root"])
    other_roots = np.asarray(comparison.others["root"])
    has_candidate = np.zeros(len(stray_roots), bool)
    is_candidate = np.zeros(len(other_roots), bool)
    for stray_index, candidate_indices in comparison.candidates():
        unconnected_indices = candidate_indices[
            other_roots[candidate_indices] != stray_roots[stray_index]
        ]
        has_candidate[stray_index], is_candidate[unconnected_indices] = (
            len(unconnected_indices) > 0,
            True,
        )
    return pa.concat_tables(
        [
            comparison.strays.filter(has_candidate),
            comparison.others.filter(is_candidate),
        ]
    ).select(_MEMBER_KEYS)


def _build_reduced_sets(
    candidates_df: DataFrame,
    texts_df: DataFrame,
    minhash: MinHash,
    block_load: int,
    materialize: Materializer,
) -> DataFrame:
    """Encode each member as a bitmap of common shingles (``bits``) and a list of other shared shingles (``rest``).

    Common shingles are sampled from one block of the bundle. The sample does not affect the intersection sizes.
    """
    member_texts_df = materialize(
        Sieve.of(candidates_df, "node")
        .possible(texts_df)
        .join(candidates_df.select(_MEMBER_KEYS), "node")
    )
    block_count = count_blocks(F.sum("n_shingles"), block_load).alias("blocks")
    sized_df = member_texts_df.join(
        materialize(candidates_df.groupBy("bundle").agg(block_count)), "bundle"
    )
    grouped_sample = sized_df.where(pmod(F.hash("node"), col("blocks")) == 0).groupBy(
        "bundle"
    )
    common_shingles_df = materialize(
        grouped_sample.applyInArrow(
            lambda rows: _find_common_shingles(rows, minhash.width),
            "bundle long, common array<long>",
        )
    )

    schema = "bundle long, node long, bits binary, rest array<long>"
    split_sets_df = materialize(
        member_texts_df.join(common_shingles_df, "bundle", "left").mapInArrow(
            partial(_split_shingle_sets, width=minhash.width), schema
        )
    )
    postings_df = split_sets_df.select(*_MEMBER_KEYS, explode("rest").alias("shingle"))
    shared_shingles_df = materialize(
        postings_df.groupBy("bundle", "shingle").count().where(col("count") > 1)
    )
    shared_postings_df = (
        Sieve.of(shared_shingles_df, "shingle")
        .possible(postings_df)
        .join(shared_shingles_df, ["bundle", "shingle"], "left_semi")
    )
    residuals_df = shared_postings_df.groupBy(_MEMBER_KEYS).agg(
        collect_list("shingle").alias("rest")
    )
    return (
        split_sets_df.drop("rest")
        .join(residuals_df, _MEMBER_KEYS, "left")
        .withColumn("rest", ifnull("rest", array()))
    )


def _build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    shingles, offsets = Words.of(texts).shingles(width)
    return [
        np.unique(doc_shingles)
        for doc_shingles in np.split(shingles.view(np.int64), offsets[1:-1])
    ]


def _find_common_shingles(sample: pa.Table, width: int) -> pa.Table:
    shingles, counts = np.unique(
        np.concatenate(_build_shingle_sets(sample["text"].combine_chunks(), width)),
        return_counts=True,
    )
    common_shingles = shingles[counts >= max(_COMMON_SHINGLE_FRACTION * len(sample), 2)]
    return pa.table(
        {
            "bundle": sample["bundle"][:1],
            "common": ragged_to_list_array(common_shingles, [0, len(common_shingles)]),
        }
    )


def _split_shingle_sets(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        values, offsets = list_array_to_ragged(pc.fill_null(batch["common"], []))
        pairs = list(
            zip(
                _build_shingle_sets(batch["text"], width),
                np.split(values, offsets[1:-1]),
            )
        )
        bitmaps = [
            np.packbits(
                np.isin(common_shingles, doc_shingles, assume_unique=True)
            ).tobytes()
            for doc_shingles, common_shingles in pairs
        ]
        residuals = [
            np.setdiff1d(doc_shingles, common_shingles, assume_unique=True)
            for doc_shingles, common_shingles in pairs
        ]
        residual_array = ragged_to_list_array(
            np.concatenate(residuals), sizes_to_offsets(list(map(len, residuals)))
        )
        yield batch.select(_MEMBER_KEYS).append_column(
            "bits", pa.array(bitmaps, pa.binary())
        ).append_column("rest", residual_array)


def _verify_candidates(minhash: MinHash, tile: pa.Table) -> pa.Table:
    """Return edges between component roots that form a spanning forest of the tile's similar pairs."""
    comparison = TileComparison(tile, minhash)
    edges = []
    strays = comparison.strays
    others = comparison.others
    stray_bitmaps, other_bitmaps = (
        _pack_uint64(_to_byte_matrix(side["bits"])) for side in (strays, others)
    )
    stray_sizes, other_sizes = (
        np.asarray(side["n_shingles"]) for side in (strays, others)
    )
    (stray_shingles, stray_offsets), (other_shingles, other_offsets) = (
        list_array_to_ragged(strays["rest"]),
        list_array_to_ragged(others["rest"]),
    )
    row_indices = offsets_to_row_indices(other_offsets)[other_shingles.argsort()]
    other_shingles = np.sort(other_shingles)
    roots = np.concatenate([others["root"], strays["root"]])

    for stray_index, candidate_indices in comparison.candidates():
        root = roots[len(others) + stray_index]
        residual = stray_shingles[
            stray_offsets[stray_index] : stray_offsets[stray_index + 1]
        ]
        posting_lists = map(
            row_indices.__getitem__,
            map(
                slice,
                other_shingles.searchsorted(residual),
                other_shingles.searchsorted(residual, "right"),
            ),
        )
        intersection_sizes = np.bincount(
            np.concatenate([row_indices[:0], *posting_lists]), minlength=len(others)
        )[candidate_indices]
        intersection_sizes += np.bitwise_count(
            other_bitmaps[candidate_indices] & stray_bitmaps[stray_index]
        ).sum(axis=1, dtype=np.int64)
        matched_roots = roots[
            candidate_indices[
                minhash.are_similar(
                    intersection_sizes,
                    other_sizes[candidate_indices] + stray_sizes[stray_index],
                )
            ]
        ]
        for other_root in np.unique(matched_roots[matched_roots != root]):
            roots[roots == other_root] = root
            edges.append((other_root, root))
    return pa.table(
        dict(zip(("node", "other"), np.array(edges, np.int64).reshape(-1, 2).T))
    )


def _to_byte_matrix(values: pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length byte strings to a matrix with one row per string."""
    data = (
        Texts.of(values.combine_chunks()).data if len(values) else np.empty(0, np.uint8)
    )
    return data.reshape(len(values), len(data) // max(len(values), 1))


def _pack_uint64(rows: np.ndarray) -> np.ndarray:
    return np.pad(rows, ((0, 0), (0, 8 - rows.shape[1] % 8))).view(np.uint64)
