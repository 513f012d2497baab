"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Documents with identical shingle sets are deduplicated into one node.
2. Each node is indexed under every (coordinate, value) *token* of its signature, and posting list lengths are counted.
   Nodes with too few shared tokens to reach the match threshold are pruned.
3. Prefix filtering: two signatures that reach the threshold must overlap in their *prefixes*, their rarest tokens.
   Posting lists with the same smallest node form a *bundle*. Each node is shuffled, with its text, once to every
   bundle in its prefix.
4. Tasks merge a bundle's posting lists, count collisions, and verify candidate pairs on their full shingle sets. They
   emit only edges that connect separate components, rather than all similar pairs.
5. Large bundles are split into blocks. Adjacent blocks are compared first, which is enough to connect a large cluster
   of near-duplicates. Nodes outside the bundle's largest component are then compared with all others, so no pair is
   missed. ``minhash_strays`` does this without replicating any text.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
)

from reportloom.llm.components import (
    connected_components,
    with_roots,
    with_component_ids,
)
from reportloom.llm.minhash_strays import find_deferred_links
from reportloom.llm.minhash_tiles import MinHash, Tile
from reportloom.llm.rows import (
    Materializer,
    count_blocks,
    filter_kept_documents,
    doc_key_column,
    materialize_with_row_ids,
    scratch_space,
    broadcast_if_small,
    stored,
    doc_text_column,
)

SHINGLES_PER_BLOCK = 200_000
# Each document counts as at least this many shingles, which also caps the number of documents per block.
_MIN_LOAD = 500


def near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
    shingles_per_block: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than the shingle width forms one shingle;
    a text with no words matches nothing. ``component_id`` is the smallest ID in the connected component. ``kept`` is
    true when the row's ID equals it, so duplicate rows get the same flag. Null IDs sort last: ``component_id`` is null
    only if the component has no other ID.
    """
    return _flag_duplicates(
        documents, minhash, id_col, text_col, shingles_per_block
    ).drop("key")


def drop_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that :func:`near_duplicates` keeps, with all their columns, deduplicated by ID and text."""
    return filter_kept_documents(
        documents,
        _flag_duplicates(documents, minhash, id_col, text_col, SHINGLES_PER_BLOCK),
        id_col,
        text_col,
    )


def _flag_duplicates(
    documents: DataFrame, minhash: MinHash, id_col: str, text_col: str, block_load: int
) -> DataFrame:
    texts_df = documents.select(
        doc_key_column(id_col, text_col),
        doc_text_column(text_col).cast("binary").alias("text"),
    )
    schema = "key struct<doc_id: long, text_hash: long>, n_shingles long, digest binary, signature array<long>"
    with scratch_space(documents.sparkSession) as materialize:
        sketches_df = materialize_with_row_ids(
            texts_df.mapInArrow(minhash.sketch, schema), materialize
        )
        digest_groups_df = sketches_df.groupBy("digest").agg(
            F.min("row").alias("node"), count("*").alias("copies")
        )
        joined_df = sketches_df.join(
            materialize(digest_groups_df.where(col("copies") > 1)), "digest", "left"
        )
        doc_nodes_df = materialize(
            joined_df.select(
                "key", "n_shingles", "row", coalesce("node", "row").alias("node")
            )
        )
        is_duplicate = col("row") != col("node")
        nodes_df = sketches_df.join(
            broadcast_if_small(doc_nodes_df.where(is_duplicate).select("row")),
            "row",
            "left_anti",
        )

        candidates_df = materialize(
            _build_prefixes(nodes_df, minhash.min_matches, materialize).join(
                doc_nodes_df.where(~is_duplicate).drop("row"), "node"
            )
        )
        candidate_texts_df = texts_df.join(
            broadcast_if_small(candidates_df.select("key")), "key", "left_semi"
        ).dropDuplicates(["key"])
        roots_df = _cluster_within_bundles(
            materialize(candidates_df.join(candidate_texts_df, "key").drop("key")),
            minhash,
            block_load,
        )
        labeled_df = with_component_ids(
            with_roots(doc_nodes_df, roots_df).withColumn("doc_id", col("key.doc_id")),
            "doc_id",
        )
    return labeled_df.select("key", "doc_id", "n_shingles", "component_id", "kept")


def _build_prefixes(
    nodes_df: DataFrame, min_matches: int, materialize: Materializer
) -> DataFrame:
    """Return the shared ``tokens`` and their rarest-first ``prefix`` for each ``node`` that could have a match."""
    postings_df = nodes_df.select(
        col("row").alias("node"), explode("signature").alias("token")
    )
    token_stats_df = postings_df.groupBy("token").agg(
        count("*").alias("length"), F.min("node").alias("bundle")
    )
    shared_postings_df = postings_df.join(
        materialize(token_stats_df.where(col("length") > 1)), "token"
    )
    rarest_first = sort_array(collect_list(struct("length", "token", "bundle")))
    entries_df = shared_postings_df.groupBy("node").agg(rarest_first.alias("entries"))
    prefix_size = size("entries") - min_matches + 1
    return entries_df.where(prefix_size > 0).select(
        "node",
        col("entries.token").alias("tokens"),
        F.slice("entries", 1, prefix_size).alias("prefix"),
    )


def _cluster_within_bundles(
    candidates_df: DataFrame, minhash: MinHash, block_load: int
) -> DataFrame:
    """Compare candidates within each bundle and return the component ``root`` of every ``node`` with an edge."""
    members_df = candidates_df.withColumn(
        "bundle", explode(array_distinct("prefix.bundle"))
    ).withColumns(
        {
            "listed": F.filter(
                "prefix", lambda entry: entry["bundle"] == col("bundle")
            )["token"],
            "load": greatest("n_shingles", lit(_MIN_LOAD)),
        }
    )
    block_counts_df = stored(
        members_df.groupBy("bundle").agg(
            count_blocks(F.sum("load"), block_load).alias("blocks")
        )
    )
    block_count = col("blocks")
    block_id = pmod(F.hash("bundle", "node"), col("blocks"))
    min_matches = minhash.min_matches

    def find_tile_edges(rows: pa.Table) -> pa.Table:
        return Tile(rows, minhash, min_matches).links()

    # Tile t contains blocks t and t + 1, so bundles with at most two blocks are fully compared in this pass.
    tile_ids = sequence(
        greatest(block_id - 1, lit(0)),
        greatest(least(block_id, block_count - 2), lit(0)),
    )
    tiles_df = members_df.join(block_counts_df, "bundle").withColumn(
        "tile", explode(tile_ids)
    )
    tile_inputs_df = tiles_df.select(
        "bundle",
        "tile",
        (block_count <= 2).alias("is_whole_bundle"),
        "node",
        "listed",
        "tokens",
        "text",
    )
    edges_df = stored(
        tile_inputs_df.groupBy("bundle", "tile").applyInArrow(
            find_tile_edges, "node long, other long"
        )
    )
    roots_df = connected_components(edges_df)

    large_bundles_df = with_roots(
        members_df.join(block_counts_df.where(block_count > 2), "bundle"), roots_df
    )
    component_sizes_df = large_bundles_df.groupBy("bundle", "root").count()
    largest_components_df = component_sizes_df.groupBy("bundle").agg(
        max_by("root", "count").alias("core"), count("*").alias("parts")
    )
    largest_components_df = stored(largest_components_df.where(col("parts") > 1))
    if largest_components_df.isEmpty():
        return roots_df
    unresolved_df = large_bundles_df.join(largest_components_df, "bundle").withColumn(
        "is_stray", col("root") != col("core")
    )
    deferred_edges_df = find_deferred_links(
        unresolved_df, candidates_df.select("node", "text"), minhash, block_load
    )
    return (
        roots_df
        if deferred_edges_df.isEmpty()
        else connected_components(edges_df.union(deferred_edges_df))
    )
