"""Tests for the toxicity classifier. The insults and their obfuscated variants are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from returnrisk.llm import toxicity
from returnrisk.llm.toxicity import ToxicityModel
from returnrisk.llm.toxicity_features import FEATURES, FOLDS, compute_dense_features
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_pass_through,
    make_documents_df,
    random_text,
)

INSULTS = ["snarg", "blorp", "grimble", "wuzzock"]


def example(doc_id):
    rng = random.Random(doc_id)
    words = random_text(doc_id, rng.randint(20, 200)).split()
    for _ in range(3 if doc_id % 4 == 0 else 0):
        # Half of the toxic documents use a shared stem with random suffixes.
        insult = rng.choice(INSULTS) if doc_id % 8 else f"krax{rng.randrange(10**6)}"
        words.insert(rng.randrange(len(words)), insult)
    return doc_id, " ".join(words)


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 7),
        (4, 0),
        (900, 0),
        (908, 0),
        (908, 0),
        (5000, 1),
    ]
    labels_df = labels(
        spark, [*((n, int(n % 4 == 0)) for n in range(800)), *edge_case_labels]
    )
    return ToxicityModel.fit(
        make_documents_df(spark, [*map(example, range(800)), *EDGE_CASE_ROWS]),
        labels_df,
    )


def test_classifies_held_out_documents_accurately(spark, model):
    scored_pdf = model.score(
        make_documents_df(spark, map(example, range(1000, 1400)))
    ).toPandas()
    is_toxic = scored_pdf["doc_id"] % 4 == 0
    assert (scored_pdf["predicted"] == is_toxic).mean() >= 0.98
    assert np.mean((scored_pdf["score"] - is_toxic) ** 2) < 0.02
    assert (scored_pdf["predicted"] == (scored_pdf["score"] >= 0.7)).all()


def test_scores_edge_case_rows_and_drops_only_toxic_documents(spark, model):
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, example(2000), (None, example(2004)[1])]
    )
    scored_rows = model.score(docs_df).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS) + 2 and all(
        0 <= row["score"] <= 1 for row in scored_rows
    )
    filtered_df = model.drop_toxic(docs_df)
    assert filtered_df.count() == len(EDGE_CASE_ROWS)
    assert_columns_pass_through(filtered_df, docs_df)


def test_features_detect_targeted_insults_emphasis_and_obfuscation(model):
    texts = [
        "you are a snarg",
        "you said so and then we all met a snarg",
        "SN4RG!! bl0rp",
        "",
    ]
    matrix = compute_dense_features(
        model.lexicon.value, pa.array(texts), np.full(len(texts), FOLDS)
    )
    is_positive = dict(zip(FEATURES, (matrix.T > 0).tolist(), strict=True))
    assert is_positive["second_person_proximity"] == [True, False, False, False]
    assert is_positive["word_density"] == [True, True, False, False]
    for name in (
        "unmasked_density",
        "obfuscation_rate",
        "capitals_rate",
        "exclamation_rate",
    ):
        assert is_positive[name] == [False, False, True, False]


@pytest.mark.parametrize(
    ("known", "score"), [([], 0.0), ([(1, 0)], 0.0), ([(1, 1)], 1.0)]
)
def test_single_class_labels_fall_back_to_base_rate(spark, known, score):
    docs_df = make_documents_df(spark, map(example, range(3)))
    scored_df = ToxicityModel.fit(docs_df, labels(spark, known)).score(docs_df)
    assert [row["score"] for row in scored_df.collect()] == [score] * 3


def test_fits_on_two_labeled_rows_and_caps_training_sample(spark):
    docs_df = make_documents_df(spark, [(0, None), (1, "snarg")])
    labels_df = labels(spark, [(0, 0), (1, 1)])
    scored_df = ToxicityModel.fit(docs_df, labels_df).score(docs_df)
    assert sorted(scored_df.select("doc_id", "predicted").collect()) == [(0, 0), (1, 1)]
    assert (
        toxicity._build_training_examples(docs_df, labels_df, max_rows=1).count() == 1
    )


def test_empty_input_returns_no_rows(spark, model):
    empty_df = make_documents_df(spark, [])
    assert (
        ToxicityModel.fit(empty_df, labels(spark, [(1, 1)])).score(empty_df).collect()
        == []
    )
    assert model.drop_toxic(empty_df).collect() == []
