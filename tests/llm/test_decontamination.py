"""Test that benchmark items are detected at any offset and clean documents are preserved."""

import numpy as np
import pyarrow as pa
import pytest

from returnrisk.llm.decontamination import (
    HammingIndex,
    BenchmarkIndex,
    MatchConfig,
    cumulative_bit_counts,
    drop_contaminated,
    find_contamination,
    window_fingerprints,
    with_line_fragments,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_pass_through,
    make_documents_df,
    in_order,
    random_text,
    replace_words,
)
from tests.llm.test_near_duplicates import tokenize, shingle_weights


def best_similarity(text, item):
    words, query = tokenize(text), tokenize(item)
    weights = shingle_weights(query)
    windows = (
        words[max(end - len(query), 0) : end] for end in range(len(words) + len(query))
    )
    return (
        max((shingle_weights(window) & weights).total() for window in windows)
        / weights.total()
    )


@pytest.mark.parametrize("size", [1, 6, 255, 700])
def test_window_fingerprints_match_bitwise_majority(size):
    hashes = np.random.default_rng(size).integers(0, 2**64, 1500, np.uint64)
    hashes[200:1100] = hashes[200]
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    bit_counts = np.lib.stride_tricks.sliding_window_view(bits, size, axis=0).sum(
        axis=2
    )
    expected = np.packbits(2 * bit_counts > size).view(np.uint64)
    assert np.array_equal(
        window_fingerprints(cumulative_bit_counts(hashes, size), size), expected
    )


@pytest.mark.parametrize("radius", [0, 3, 7, 10])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 100, np.uint64)
    noise = np.packbits(rng.random((4000, 64)) < rng.random((4000, 1)) / 4).view(
        np.uint64
    )
    queries = rng.choice(fingerprints, 4000) ^ noise
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    actual = HammingIndex(fingerprints, radius).within_radius(queries)
    assert set(zip(*actual, strict=True)) == set(zip(*expected, strict=True)) != set()


def test_fuzzy_search_has_high_recall_and_verifies_matches():
    items = [random_text(n, 30 + n % 60) for n in range(300)]
    texts = [
        f"{random_text(n + 500, 20)} {replace_words(item, *range(n % 25, 30, 11 + n % 20))} {random_text(900, 20)}"
        for n, item in enumerate(items)
    ]
    doc_idx, item_idx, similarities = BenchmarkIndex(
        pa.array(items), MatchConfig()
    ).search(pa.array(texts))
    exact = np.array(list(map(best_similarity, texts, items)))
    assert np.array_equal(doc_idx, item_idx) and np.all(
        exact[doc_idx] >= similarities - 1e-9
    )
    assert 100 < 0.9 * np.sum(exact >= 0.8) <= len(doc_idx) < len(items)


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(part_bytes=2500, size_digits=20)]
)
def test_detects_verbatim_items_of_any_length(spark, matching):
    items = [(size, random_text(size, size)) for size in (3, 5, 9, 15, 31, 47, 63, 300)]
    texts = dict(items)
    edge_case_items = [
        (1, None),
        (2, " ?"),
        (None, random_text(0, 20)),
        (64, texts[63]),
        items[3],
    ]
    contaminated = {
        (1, texts[3]): [3],
        (2, f"{texts[5]} {random_text(2000, 40)} {texts[47]}"): [5, 47],
        (3, "“" + texts[15].upper().replace(" ", ",\n") + "”"): [15],
        (
            4,
            f"{random_text(2001, 8100)} {texts[300]} {random_text(2002, 20_000)} {texts[9]}",
        ): [9, 300],
        (None, f"{texts[63]} {texts[63]}"): [63, 64],
        (5, random_text(0, 20)): [],
    }
    halves = [
        (6, " ".join(texts[31].split()[:15])),
        (6, " ".join(texts[31].split()[15:])),
    ]
    clean = [*EDGE_CASE_ROWS, *halves, (7, " ".join(sorted(texts[31].split())))]
    docs = make_documents_df(spark, [*contaminated, *clean])
    benchmark = make_documents_df(spark, items + edge_case_items, "item_id")
    expected = [(doc_id, True, ids, 1.0) for (doc_id, _), ids in contaminated.items()]
    expected += [(doc_id, False, [], 0.0) for doc_id, _ in clean]
    assert in_order(
        find_contamination(docs, benchmark, matching).collect()
    ) == in_order(expected)


@pytest.mark.usefixtures("every_key_hot")
def test_drops_documents_containing_item_fragments(spark):
    first = random_text(1, 7)
    middle = random_text(2, 30)
    last = random_text(3, 7)
    benchmark = make_documents_df(
        spark, [(1, f"{first}\n{middle}\n{last}"), (2, None)], "item_id"
    )
    clean = [*EDGE_CASE_ROWS, (1, f"{first} {random_text(4, 50)}")]
    docs = make_documents_df(
        spark, [*clean, (2, f"so {first}\n{last} then"), (3, middle), (3, middle)]
    )
    result_df = drop_contaminated(docs, with_line_fragments(benchmark))
    assert in_order(result_df.select("doc_id", "text").collect()) == in_order(clean)
    assert_columns_pass_through(result_df, docs)


def test_empty_tables(spark):
    docs = make_documents_df(spark, [(1, "a b")])
    benchmark = make_documents_df(spark, [(1, "a b")], "item_id")
    assert find_contamination(docs.limit(0), benchmark).collect() == []
    assert find_contamination(docs, benchmark.limit(0)).collect() == [
        (1, False, [], 0.0)
    ]
