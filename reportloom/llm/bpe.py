"""Byte-level BPE tokenization of text corpora. The vocabulary is compiled once and broadcast; no shuffle is needed."""

import json
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from reportloom.functions.common import column
from reportloom.llm.arrays import (
    sizes_to_offsets,
    list_array_to_ragged,
    iter_text_slices,
    ragged_to_list_array,
)
from reportloom.llm.bpe_automaton import Automaton, compile_merges
from reportloom.llm.bpe_splitting import build_character_classes, split_words
from reportloom.llm.rows import doc_text_column
from reportloom.llm.words import Texts

# Bytes that map to their own code point in a vocabulary file. The rest map to U+0100 and up, in order.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Unsupported tokenizer options: they would change the encoding and are disabled in plain byte-level BPE.
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


@dataclass(frozen=True)
class Tokenizer:
    """A compiled vocabulary: the bytes of each token id, added tokens (never split), and character classes."""

    automaton: Automaton
    labels: pa.Array
    added: list[bytes]
    classes: np.ndarray

    def ids_of(self, texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                self._ids_of(Texts.of(texts[row_slice]))
                for row_slice in iter_text_slices(texts)
            ]
        )

    def bytes_of(self, id_lists: pa.Array) -> pa.Array:
        ids = np.asarray(pc.list_flatten(id_lists).fill_null(-1))
        unknown_id = np.int32(len(self.labels) - 1)
        token_bytes = Texts.of(
            self.labels.take(np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id))
        )
        offsets = sizes_to_offsets(
            np.asarray(pc.list_value_length(id_lists).fill_null(0))
        )
        return (
            Texts(token_bytes.data, token_bytes.bounds[offsets])
            .to_arrow()
            .cast(pa.binary())
        )

    def _ids_of(self, texts: Texts) -> pa.Array:
        words = split_words(texts, self.classes, self.added)
        dict_encoded = words.to_arrow().dictionary_encode()
        ids_per_word = ragged_to_list_array(
            *self.automaton.encode(Texts.of(dict_encoded.dictionary))
        )
        ids, offsets = list_array_to_ragged(ids_per_word.take(dict_encoded.indices))
        return ragged_to_list_array(
            ids, offsets[words.bounds.searchsorted(texts.bounds)]
        )


def read_tokenizer(path: str | Path) -> Tokenizer:
    """Load and compile a byte-level BPE file in ``tokenizers`` format. Raise ValueError for other tokenizer types."""
    spec = json.loads(Path(path).read_text("utf-8"))
    if not _is_plain_byte_level(spec):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    non_printable_bytes = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
    code_point_to_byte = dict(enumerate(non_printable_bytes, 0x100))

    def to_bytes(token: str) -> bytes:
        return token.translate(code_point_to_byte).encode("latin-1")

    added_tokens = {
        token["content"].encode(): token["id"] for token in spec["added_tokens"]
    }
    vocab = {
        to_bytes(token): token_id for token, token_id in spec["model"]["vocab"].items()
    } | added_tokens
    merges = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in spec["model"]["merges"]
    )
    automaton = compile_merges(
        vocab,
        [(to_bytes(left), to_bytes(right)) for left, right in merges],
        list(added_tokens),
    )
    id_to_token = {token_id: token for token, token_id in vocab.items()}
    # The last label is an empty placeholder for all unknown ids.
    labels = pa.array(
        [id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 2)],
        pa.large_binary(),
    )
    return Tokenizer(automaton, labels, list(added_tokens), build_character_classes())


def encode(
    df: DataFrame,
    tokenizer: Tokenizer,
    text_col: str = "text",
    ids_col: str = "token_ids",
) -> DataFrame:
    """Tokenize ``text_col`` into ``ids_col`` without truncation, replacing any existing column of that name.

    Special tokens are not added, but those present in the text are encoded. Null and empty texts produce no tokens.
    """
    texts = make_valid_utf8(doc_text_column(text_col))
    return df.withColumn(
        ids_col,
        _make_tokenizer_udf(df, tokenizer, Tokenizer.ids_of, "array<int>")(texts),
    )


def decode(
    df: DataFrame,
    tokenizer: Tokenizer,
    ids_col: str = "token_ids",
    text_col: str = "text",
) -> DataFrame:
    """Decode the token ids in ``ids_col`` into ``text_col``, replacing any existing column of that name.

    Null and unknown ids are skipped, a null array decodes to an empty string, and invalid UTF-8 becomes U+FFFD.
    """
    decoded_bytes = _make_tokenizer_udf(df, tokenizer, Tokenizer.bytes_of, "binary")(
        column(ids_col)
    )
    return df.withColumn(text_col, make_valid_utf8(decoded_bytes.cast("string")))


def round_trip(
    df: DataFrame, tokenizer: Tokenizer, text_col: str = "text"
) -> DataFrame:
    """:func:`encode` into ``token_ids`` and :func:`decode` into ``decoded``, using one Python worker per task.

    Existing columns with those names are replaced. Null text produces no tokens and decodes to an empty string.
    """

    def encode_and_decode(local_tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
        ids = local_tokenizer.ids_of(texts)
        return pa.StructArray.from_arrays(
            [ids, local_tokenizer.bytes_of(ids)], ["ids", "bytes"]
        )

    round_trip_udf = _make_tokenizer_udf(
        df, tokenizer, encode_and_decode, "ids array<int>, bytes binary"
    )
    result_df = df.withColumn(
        "decoded", round_trip_udf(make_valid_utf8(doc_text_column(text_col)))
    )
    return result_df.withColumns(
        {
            "token_ids": col("decoded.ids"),
            "decoded": col("decoded.bytes").cast("string"),
        }
    )


def _make_tokenizer_udf(
    df: DataFrame,
    tokenizer: Tokenizer,
    func: Callable[[Tokenizer, pa.Array], pa.Array],
    return_type: str,
) -> Callable[[Column], Column]:
    # Broadcast only plain values, since this package's classes may not be importable on the executors.
    fields = (
        tuple(tokenizer.automaton),
        tokenizer.labels,
        tokenizer.added,
        tokenizer.classes,
    )
    broadcast_fields = df.sparkSession.sparkContext.broadcast(fields)

    @arrow_udf(return_type)
    def tokenizer_udf(values: pa.Array) -> pa.Array:
        automaton_tables, *other_fields = broadcast_fields.value
        return func(Tokenizer(Automaton(*automaton_tables), *other_fields), values)

    # Marked nondeterministic only to stop Spark from re-evaluating the UDF for each reference to its result.
    return tokenizer_udf.asNondeterministic()


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    return (
        (model["type"], pre_tokenizer.get("type"), spec["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(map(model.get, _MODEL_OPTIONS))
        and not any(
            token.get(option)
            for token in spec["added_tokens"]
            for option in _ADDED_TOKEN_OPTIONS
        )
    )
