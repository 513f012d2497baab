import os
import random
import time
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from reportloom.llm import bpe, jobs
from reportloom.llm.bpe_automaton import compile_merges
from reportloom.llm.words import Texts
from tests.llm.corpus import make_documents_df, edge_case_rows, to_sorted_tuples


@pytest.fixture(scope="module")
def tokenizer():
    return jobs.load_tokenizer()


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY_FILE))
    )


def apply_merges_sequentially(word, merges):
    tokens = [bytes([byte]) for byte in word]
    while candidates := [
        (merges.index(pair), i)
        for i, pair in enumerate(pairwise(tokens))
        if pair in merges
    ]:
        i = min(candidates)[1]
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


@settings(max_examples=300, deadline=None)
@given(st.integers(0, 10**9))
def test_automaton_matches_sequential_merges(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b", b"c"]
    merges = []
    for _ in range(25):
        left, right = (tokens[int(len(tokens) * rng.random() ** 2)] for _ in range(2))
        if left + right not in tokens:
            merges.append((left, right))
            tokens.append(left + right)
    vocab = [bytes([byte]) for byte in range(256)] + tokens[3:]
    automaton = compile_merges(
        {token: token_id for token_id, token in enumerate(vocab)}, merges
    )
    words = [b"".join(rng.choices(tokens, k=rng.randrange(1, 8))) for _ in range(150)]
    ids, offsets = automaton.encode(Texts.of(pa.array(words)))
    for word, (start, end) in zip(words, pairwise(offsets), strict=True):
        assert [
            vocab[token_id] for token_id in ids[start:end]
        ] == apply_merges_sequentially(word, merges)


def test_rejects_unsupported_vocabularies():
    with pytest.raises(ValueError, match="earlier tokens"):
        compile_merges({}, [(b"ab", b"c")])
    with pytest.raises(ValueError, match="byte-level"):
        bpe.read_tokenizer(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_edge_case_texts_match_reference_encoding_and_round_trip(
    spark, tokenizer, library
):
    rng = random.Random(1)
    chars = [
        chr(code_point) for code_point in (*range(0x3100), *range(0xE000, 0x33500, 7))
    ]
    vocab = [token.decode(errors="ignore") for token in tokenizer.labels.to_pylist()]
    texts = [
        "a<|endoftext|><|endoftext|> b <|endoftext|",
        "I'll  say\n\n it's 'S ''d  \t",
        "=" * 5001,
        "".join(f"{char}'s {char}{char}1" for char in chars),
        "".join(rng.choices(vocab, k=50_000)),
        *(
            "".join(
                rng.choices([*"'' \n\xa0stmdrevl1.é", "<|endoftext|>"], k=size % 12)
            )
            for size in range(3000)
        ),
    ]
    documents_df = make_documents_df(spark, edge_case_rows() + list(enumerate(texts)))
    rows = bpe.decode(
        bpe.encode(documents_df, tokenizer), tokenizer, text_col="decoded"
    ).collect()
    assert len(rows) == documents_df.count()
    for row in rows:
        assert (
            row.token_ids
            == library.encode(row.text or "", add_special_tokens=False).ids
        )
        assert (row.decoded, row["a.b"]) == (row.text or "", "extra")


def test_encodes_megabyte_words_within_time_limit(tokenizer, library):
    texts = ["".join(random.Random(3).choices("aeinrstxz", k=2**20)), "y" * 2**20]
    start_time = time.process_time()
    ids = tokenizer.ids_of(pa.array(texts)).to_pylist()
    assert time.process_time() - start_time < 20
    assert ids == [library.encode(text, add_special_tokens=False).ids for text in texts]


def test_round_trip_handles_null_text_and_overwrites_output_columns(
    spark, tokenizer, library
):
    documents_df = make_documents_df(
        spark, edge_case_rows(), clashing=("token_ids", "decoded")
    )
    result_df = bpe.round_trip(documents_df, tokenizer)
    assert result_df.columns == documents_df.columns
    for row in result_df.collect():
        assert (
            row.token_ids
            == library.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded == (row.text or "")


def test_decoding_invalid_token_ids_matches_reference(spark, tokenizer, library):
    rng = random.Random(2)
    id_lists = [
        None,
        [],
        [64, None, -5, 10**6, 65],
        *(rng.choices(range(256), k=30) for _ in range(50)),
    ]
    token_ids_df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "token_ids array<long>"
    )
    for row in bpe.decode(token_ids_df, tokenizer).collect():
        nonnegative_ids = [
            token_id
            for token_id in row.token_ids or []
            if token_id is not None and token_id >= 0
        ]
        expected = library.decode(nonnegative_ids, skip_special_tokens=False)
        assert row.text == expected


def test_empty_input(spark, tokenizer):
    assert (
        bpe.decode(
            bpe.encode(make_documents_df(spark, []), tokenizer), tokenizer
        ).collect()
        == []
    )


def test_job_matches_reference_digests_in_single_pass(
    spark, data_dir, supplied_rows, library
):
    expected = []
    for doc_id, text, *_ in supplied_rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        texts = ",".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), *(sha256(text.encode()).hexdigest() for text in texts))
        )
    result_df = jobs.bpe_round_trip(spark, data_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("byte_pairs(") == 1
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(expected)
