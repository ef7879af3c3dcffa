"""Tests that substring deduplication matches a brute-force sliding-window reference."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from returnrisk.llm import repeated_strings, suffix_sort
from returnrisk.llm.repeated_strings import remove_repeated_strings
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, in_order, random_text


def brute_force_repeated_strings(rows, min_bytes):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[n : n + min_bytes]
        for text in texts
        for n in range(len(text) - min_bytes + 1)
    )
    for (doc_id, _), text in zip(rows, texts, strict=True):
        repeat_mask = bytearray(len(text))
        for start in range(len(text) - min_bytes + 1):
            if counts[text[start : start + min_bytes]] > 1:
                repeat_mask[start : start + min_bytes] = b"x" * min_bytes
        deduplicated = bytes(
            byte
            for byte, is_repeated in zip(text, repeat_mask, strict=True)
            if not is_repeated
        )
        yield doc_id, len(text), [
            match.span() for match in re.finditer(b"x+", repeat_mask)
        ], deduplicated


def assert_matches_brute_force(spark, rows, min_bytes, **options):
    actual = remove_repeated_strings(
        make_documents_df(spark, rows), min_bytes, **options
    ).collect()
    actual = [
        (*leading_fields, list(map(tuple, spans)), deduplicated)
        for *leading_fields, spans, deduplicated in actual
    ]
    assert in_order(actual) == in_order(brute_force_repeated_strings(rows, min_bytes))


def assert_suffixes_sorted(texts):
    data = np.frombuffer(b"".join(texts), np.uint8)
    suffixes = [text[start:] for text in texts for start in range(len(text))]
    suffix_lengths, group_sizes = (
        np.array(list(map(len, items))) for items in (suffixes, texts)
    )
    order, lcp = suffix_sort.suffix_array(
        data, np.arange(len(data)), suffix_lengths, group_sizes
    )
    expected = [sorted(text[start:] for start in range(len(text))) for text in texts]
    assert [suffixes[index] for index in order] == sum(expected, [])

    def common_prefix_length(first, second):
        return max(n for n in range(len(first) + 1) if second.startswith(first[:n]))

    assert lcp.tolist() == sum(
        ([-1, *map(common_prefix_length, group, group[1:])] for group in expected), []
    )


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.lists(
        st.text("ab\x00", min_size=1, max_size=50).map(str.encode),
        min_size=1,
        max_size=4,
    )
)
def test_suffix_and_lcp_arrays_match_reference(texts):
    assert_suffixes_sorted(texts)


def test_suffix_sort_retries_on_hash_collision(monkeypatch):
    attempts = []
    original_hash_base = suffix_sort.hash_base
    # With base 1 all anagrams collide.
    bases = {0: 1, 1: original_hash_base(1)}
    monkeypatch.setattr(
        suffix_sort,
        "hash_base",
        lambda attempt: attempts.append(attempt) or bases[attempt],
    )
    assert_suffixes_sorted([b"abbabaabbaababba"])
    assert attempts == [0, 1]


def test_matches_brute_force_on_duplicate_passages_and_edge_case_rows(spark):
    passage = random_text(1, 120)
    boundary_text = random_text(2, 200).encode("ascii", "ignore").decode()
    rows = [
        *(
            (n, f"{random_text(n, 70)} {passage} {random_text(n + 50, 70)}")
            for n in range(10, 14)
        ),
        (20, f"<{boundary_text[:400]}>{boundary_text[500:899]}<"),
        (21, f"[{boundary_text[:400]}]{boundary_text[500:899]}["),
        (22, f"{random_text(22, 80)}|{random_text(23, 10)}|{random_text(22, 80)}"),
        (23, "é" * 200),
        (24, "ö" * 201),
        (25, random_text(25, 40) + "tick tock " * 300 + random_text(26, 40)),
        (26, "tick tock " * 40),
        # Neither half reaches the minimum length, and matches must not cross document boundaries.
        (27, passage[:300]),
        (27, passage[300:600]),
        *EDGE_CASE_ROWS,
    ]
    assert_matches_brute_force(spark, rows, 400)


@pytest.mark.parametrize(("size", "max_bucket_pieces"), [(1, 512), (13, 512), (17, 2)])
def test_matches_brute_force_on_two_letter_alphabet(spark, size, max_bucket_pieces):
    rng = random.Random(size)
    rows = [(n, "".join(rng.choices("ab", k=rng.randrange(200)))) for n in range(40)]
    assert_matches_brute_force(
        spark, [*rows, (40, "c")], size, max_bucket_pieces=max_bucket_pieces
    )


@pytest.mark.usefixtures("every_key_hot")
def test_bucket_size_is_bounded_when_all_documents_share_a_passage(spark, monkeypatch):
    rng = random.Random(0)
    passage = random_text(3, 110)
    max_bucket_sizes = []
    rows = [
        (
            n,
            random_text(n + 10, 60)
            + passage[rng.randrange(250) : -rng.randrange(1, 250)]
            + str(n),
        )
        for n in range(120)
    ]
    original_sorted_repeats = repeated_strings._sorted_repeats

    def sorted_repeats_spy(pieces_df, min_bytes):
        bucket_sizes = Counter(
            bucket for bucket, _ in set(pieces_df["bucket", "piece_key"].collect())
        )
        max_bucket_sizes.append(max(bucket_sizes.values(), default=0))
        return original_sorted_repeats(pieces_df, min_bytes)

    monkeypatch.setattr(repeated_strings, "_sorted_repeats", sorted_repeats_spy)
    assert_matches_brute_force(spark, rows, 400, max_bucket_pieces=30)
    assert len(max_bucket_sizes) > 1 and max(max_bucket_sizes) <= 30


def test_empty_input_returns_no_rows(spark):
    assert_matches_brute_force(spark, [], 400)
