"""Test that near-duplicate clusters match an all-pairs comparison, regardless of block size."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from returnrisk.llm import darts
from returnrisk.llm.components import connected_components
from returnrisk.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from returnrisk.llm.words import ShingleSets
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_pass_through,
    make_documents_df,
    in_order,
    random_text,
    replace_words,
)


def shingle_weights(words):
    starts = range(max(len(words) - 4, min(len(words), 1)))
    counts = Counter(tuple(words[start : start + 5]) for start in starts)
    return Counter({shingle: 1 + math.log(count) for shingle, count in counts.items()})


def tokenize(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def weighted_jaccard(first, second):
    overlap = sum(
        min(first[shingle], second[shingle]) for shingle in first.keys() & second.keys()
    )
    return overlap and overlap / (first.total() + second.total() - overlap)


def brute_force_near_duplicates(rows):
    weights, labels = [shingle_weights(tokenize(text)) for _, text in rows], list(
        range(len(rows))
    )
    for a, b in combinations(range(len(rows)), 2):
        if (rows[a][1] or "") == (rows[b][1] or "") or weighted_jaccard(
            weights[a], weights[b]
        ) >= 0.8 - 1e-9:
            labels = [labels[a] if label == labels[b] else label for label in labels]
    for (doc_id, _), doc_label in zip(rows, labels, strict=True):
        ids = [
            row[0]
            for row, label in zip(rows, labels, strict=True)
            if label == doc_label
        ]
        yield doc_id, min((n for n in ids if n is not None), default=None), len(ids)


def make_near_duplicate_rows():
    rng = random.Random(0)
    base = random_text(1, 200)
    passage = random_text(2, 150)
    edit_chain = [random_text(3, 200)]
    for step in range(12):
        edit_chain.append(
            replace_words(edit_chain[-1], 5 * step, 5 * step + 65, 5 * step + 130)
        )
    boundary_words = random_text(4, 104).split()
    texts = [
        *(
            replace_words(base, *rng.sample(range(200), rng.randint(1, 5)))
            for _ in range(50)
        ),
        *(f"{passage} {random_text(100 + n, rng.randint(8, 60))}" for n in range(40)),
        *edit_chain,
        *[random_text(5, 60)] * 5,
        random_text(5, 60).upper().replace(" ", "!\n"),
        # Threshold cases: similarity to the full text is exactly 0.8, then just below 0.8.
        *(
            " ".join(words)
            for words in (boundary_words, boundary_words[:84], boundary_words[21:])
        ),
        *(f"{random_text(n, 30)} {'over and over ' * 300}" for n in (6, 7)),
        "One!",
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (None, replace_words(EDGE_CASE_ROWS[6][1], 29_999)),
    ]


@pytest.mark.parametrize(
    "shuffled", [False, True], ids=["one block", "small blocks, salted"]
)
def test_clusters_match_brute_force(spark, request, shuffled):
    if shuffled:
        request.getfixturevalue("every_key_hot")
    rows = make_near_duplicate_rows()
    config = SimilarityConfig(block_texts=3 if shuffled else 128)
    actual = cluster_near_duplicates(make_documents_df(spark, rows), config).collect()
    assert in_order(row[:3] for row in actual) == in_order(
        brute_force_near_duplicates(rows)
    )
    assert all(row["kept"] == (row["doc_id"] == row["class_id"]) for row in actual)


def test_keeps_one_row_per_cluster(spark):
    text = random_text(1, 100)
    rows = [(3, text), (2, replace_words(text, 0)), (None, text), *EDGE_CASE_ROWS]
    docs = make_documents_df(spark, rows)
    result_df = drop_near_duplicates(docs)
    expected = set(rows) - {(3, text), (None, text), (901, ""), (None, None)}
    assert in_order(result_df.select("doc_id", "text").collect()) == in_order(expected)
    assert_columns_pass_through(result_df, docs)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "texts",
    [
        (random_text(1, 300), random_text(1, 150)),
        (random_text(1, 9000), random_text(1, 8000)),
        ("a b c d e " * 2, "a b c d e " * 40),
        (random_text(1, 50), random_text(2, 50)),
    ],
    ids=["half", "long", "weights", "disjoint"],
)
def test_signature_match_rate_approximates_weighted_jaccard(texts):
    first, second = darts.compute_signatures(
        ShingleSets.of_texts(pa.array(texts), 5), 4096
    )
    expected = weighted_jaccard(*(shingle_weights(tokenize(text)) for text in texts))
    assert np.mean(first == second) == pytest.approx(expected, abs=0.025)
    (unbatched,) = darts.compute_signatures(
        ShingleSets.of_texts(pa.array(texts[1:]), 5), 4096
    )
    assert np.array_equal(unbatched, second)


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(60), 60)
    star = [(199, node) for node in range(100, 199)]
    edges = [*zip(path, path[1:], strict=False), *star, (7, 7), (500, 500)]
    roots = dict(
        connected_components(
            spark.createDataFrame(edges * 2, "a long, b long")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(range(101, 200), 100)
