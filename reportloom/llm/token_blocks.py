"""Multi-document token blocks, with a serialized format about a third the size of the source text."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from reportloom.llm.arrays import (
    sizes_to_offsets,
    group_by_min_size,
    slice_batches,
    ragged_to_list_array,
)
from reportloom.llm.words import Words

TOKENS_PER_BLOCK = 500_000
PACKED_BLOCK_SCHEMA = (
    "doc_ids array<long>, bounds binary, vocabulary binary, codes binary"
)


@dataclass(frozen=True)
class TokenBlock:
    """A batch of document ids and their token hashes, including markers, as a ragged array."""

    doc_ids: pa.Array
    tokens: np.ndarray
    bounds: np.ndarray

    def packed(self) -> pa.RecordBatch:
        """Serialize the block to one row. Tokens are dictionary-encoded, then byte-shuffled for better compression."""
        codes, vocabulary = pd.factorize(self.tokens)
        shuffled_bytes = codes.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
        buffers = {
            "bounds": self.bounds,
            "vocabulary": vocabulary,
            "codes": pa.compress(shuffled_bytes, "zstd"),
        }
        doc_ids = ragged_to_list_array(self.doc_ids, [0, len(self.doc_ids)])
        return pa.record_batch(
            {"doc_ids": doc_ids}
            | {name: [bytes(buffer)] for name, buffer in buffers.items()}
        )

    @classmethod
    def unpacked(cls, row: pa.RecordBatch | pa.Table) -> "TokenBlock":
        offsets = np.frombuffer(row["bounds"][0].as_py(), np.int64)
        shuffled_bytes = np.frombuffer(
            pa.decompress(row["codes"][0].as_py(), 4 * offsets[-1], "zstd"), np.uint8
        )
        codes = shuffled_bytes.reshape(4, -1).T.ravel().view("<u4")
        return cls(
            row["doc_ids"][0].values,
            np.frombuffer(row["vocabulary"][0].as_py(), np.uint64)[codes],
            offsets,
        )


def iter_token_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[TokenBlock]:
    """Tokenize rows of ``doc_id`` and ``text`` into blocks, flushing each at ``TOKENS_PER_BLOCK`` or more tokens."""
    sub_blocks = (
        TokenBlock(batch["doc_id"], *Words.of(batch["text"]).marked())
        for batch in slice_batches(batches)
    )
    for blocks in group_by_min_size(
        sub_blocks, TOKENS_PER_BLOCK, lambda block: len(block.tokens)
    ):
        doc_ids = pa.concat_arrays([block.doc_ids for block in blocks])
        tokens = [block.tokens for block in blocks]
        sizes = np.concatenate([np.diff(block.bounds) for block in blocks])
        yield TokenBlock(doc_ids, np.concatenate(tokens), sizes_to_offsets(sizes))
