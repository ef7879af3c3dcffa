"""Test that prefix-table BPE matches tiktoken and incremental edits match full re-encoding."""

import base64
import os
import random
import unicodedata
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from returnrisk.llm.byte_pairs import (
    SPLIT_PATTERN,
    Tokenizer,
    Vocabulary,
    encode_documents,
)
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, in_order, random_text

TRICKY_TEXT = st.text("aaeeth s'lr  \n\t.!01é日🙂 \x1c", max_size=60)


def ranks_path(name: str = "byte_bpe_50k.tiktoken") -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def load_tiktoken_encoder(path: Path):
    lines = (line.partition(b" ") for line in path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, _, rank in lines}
    options = {
        "pat_str": SPLIT_PATTERN.pattern,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("own", **options).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(ranks_path())


@pytest.fixture(scope="module")
def expected_ids():
    return load_tiktoken_encoder(ranks_path())


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer(spark)


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(TRICKY_TEXT | st.text(), min_size=1, max_size=4))
def test_token_ids_match_tiktoken(vocabulary, expected_ids, texts):
    expected = list(map(expected_ids, texts))
    assert list(map(vocabulary.encode, texts)) == expected
    assert vocabulary.encode_all(pa.array(texts)).to_pylist() == expected


def test_pretokenization_matches_tiktoken_for_assigned_code_points(
    vocabulary, expected_ids
):
    # Skip unassigned code points: whether they are letters depends on a library's Unicode version.
    characters = map(chr, range(0x34000))
    text = "".join(
        f"{c}'s  " for c in characters if unicodedata.category(c) not in ("Cn", "Cs")
    )
    assert vocabulary.encode_all(pa.array([text])).to_pylist() == [expected_ids(text)]


def test_batch_encoding_avoids_per_word_regex_matching(
    vocabulary, expected_ids, monkeypatch
):
    parts = [*"' \n\xa0\u2003\0strevmldS1².é日", "'s", "'re", "'ve", "'ll"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randrange(9))) for _ in range(30_000)]
    monkeypatch.setattr("returnrisk.llm.byte_pairs.SPLIT_PATTERN", None)
    assert vocabulary.encode_all(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_encoding_is_vectorized_for_long_unspaced_text(
    vocabulary, expected_ids, monkeypatch
):
    rng = random.Random(0)
    extend = vocabulary.extend
    calls = []
    texts = [
        "".join(rng.choices("日本語のtheing", k=rng.randrange(70, 99)))
        for _ in range(2000)
    ]
    monkeypatch.setattr(
        vocabulary, "extend", lambda *args: calls.append(args) or extend(*args)
    )
    assert vocabulary.encode_all(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )
    assert len(calls) < len(texts) / 10


def test_multilingual_vocabulary_matches_tiktoken():
    path = ranks_path("byte_bpe_multi_50k.tiktoken")
    text = f"Привет, 世界! {random_text(1, 300)}"
    assert Vocabulary.read(path).encode(text) == load_tiktoken_encoder(path)(text)


def test_prefix_table_encodes_every_prefix(vocabulary, expected_ids):
    word = "internationalizationaaaaaaaaabababab" + random_text(2, 30).replace(" ", "")
    table = []
    for length, letter in enumerate(word, start=1):
        previous_table = list(table)
        vocabulary.extend(table, letter.encode())
        assert table[: len(previous_table)] == previous_table
        assert vocabulary.trace(table) == expected_ids(word[:length])


@settings(max_examples=500, deadline=None, database=None)
@given(TRICKY_TEXT, TRICKY_TEXT, TRICKY_TEXT, TRICKY_TEXT)
def test_splice_matches_full_reencoding(
    vocabulary, expected_ids, prefix, old, suffix, new
):
    start = len(prefix.encode())
    end = len((prefix + old).encode())
    spliced_ids = vocabulary.splice(
        expected_ids(prefix + old + suffix), start, end, new
    )
    assert spliced_ids == expected_ids(prefix + new + suffix)


def test_splice_reencodes_only_nearby_words(vocabulary, expected_ids, monkeypatch):
    text = " ".join(random.Random(0).choices(["red", "green", "blue"], k=5000))
    calls = []
    encode = vocabulary.encode
    monkeypatch.setattr(
        vocabulary, "encode", lambda part: calls.append(part) or encode(part)
    )
    spliced_ids = vocabulary.splice(expected_ids(text), 9000, 9002, "X")
    assert spliced_ids == expected_ids(f"{text[:9000]}X{text[9002:]}")
    assert sum(map(len, calls)) < 20


def test_vocabulary_rejects_tokens_without_valid_merge():
    with pytest.raises(ValueError, match="no merge"):
        Vocabulary({bytes([byte]): byte for byte in range(256)} | {b"abc": 256})


def test_edge_case_documents_round_trip(spark, tokenizer, expected_ids):
    rows = [*EDGE_CASE_ROWS, (1, "<|endoftext|> isn't special")]
    actual = encode_documents(make_documents_df(spark, rows), tokenizer).collect()
    expected = [
        (doc_id, expected_ids(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert in_order(actual) == in_order(expected)
    assert encode_documents(make_documents_df(spark, []), tokenizer).collect() == []


def test_unknown_and_null_ids_decode_to_null(spark, tokenizer):
    id_lists = [[15496], [], None, [1, None], [50256], [-1], [2**31 - 1]]
    df = spark.createDataFrame(
        list(enumerate(id_lists)), "n int, ids array<int>"
    ).coalesce(1)
    decoded = sorted(df.select("n", tokenizer.decode(F.col("ids"))).collect())
    assert [value for _, value in decoded] == [b"Hello", b"", *[None] * 5]


def test_append_and_splice_column_expressions(spark, tokenizer, expected_ids):
    edits = [
        ("the quick bro", "wn fox", 4, 9),
        (None, "new", None, -3),
        ("end ", None, -5, 99),
    ]
    df = spark.createDataFrame(
        edits, "text string, more string, start int, end int"
    ).coalesce(1)
    df = df.withColumn("ids", tokenizer.encode(F.col("text")))
    ids = F.col("ids")
    spliced = tokenizer.splice(ids, F.col("start"), F.col("end"), F.col("more"))
    actual = df.select(tokenizer.append(ids, F.col("more")), spliced).collect()
    texts = [("the quick brown fox", "the wn fox bro"), ("new", "new"), ("end ", "")]
    assert in_order(actual) == in_order(map(expected_ids, pair) for pair in texts)
