"""Splits, folds and rebalancing produce exact sizes and are random but reproducible."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from returnrisk.modeling.rebalancing import oversample, undersample
from returnrisk.modeling.splitting import (
    assign_stratified_folds,
    split_stratified,
    mark_systematic_sample,
)
from returnrisk.operators.ordering import IndexedRows
from returnrisk.plans import preparation, preparation_sql
from returnrisk.schemas import CATEGORY_CODES, MATRIX_FEATURES, INTEGER_INPUTS
from tests.helpers import assert_same_rows, run_sql, to_sorted_tuples

FEATURES = list(MATRIX_FEATURES)


def orders(spark, delivered: int, returned: int):
    return spark.range(delivered + returned).select(
        F.col("id").cast("string").alias("sub_order_no"),
        (F.col("id") >= delivered).cast("int").alias("is_rto"),
    )


def make_feature_matrix(spark, delivered: int, returned: int):
    values = {
        name: (F.abs(F.hash("sub_order_no", F.lit(name))) % 50) * 1.0
        for name in FEATURES
    }
    return orders(spark, delivered, returned).withColumns(values)


@pytest.mark.parametrize(
    ("sizes", "test", "validation"),
    [
        ((74, 56), (15, 11), (7, 6)),
        ((5, 5), (1, 1), (1, 0)),
        ((1, 1), (1, 0), (0, 1)),
        ((0, 1), (0, 1), (0, 0)),
        ((15, 0), (3, 0), (2, 0)),
        ((0, 0), (0, 0), (0, 0)),
    ],
)
def test_stratified_split_has_exact_class_counts(spark, sizes, test, validation):
    df = split_stratified(orders(spark, *sizes), {"test": 0.2, "validation": 0.1}, 42)
    counts = Counter(to_sorted_tuples(df, "split", "is_rto"))
    assert (counts["test", 0], counts["test", 1]) == test
    assert (counts["validation", 0], counts["validation", 1]) == validation
    assert sum(counts.values()) == sum(sizes)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "draw",
    [
        lambda df, seed: split_stratified(df, {"test": 0.2}, seed),
        lambda df, seed: assign_stratified_folds(df, 5, seed),
        lambda df, seed: undersample(df, seed).rows,
        lambda df, seed: oversample(df, seed).rows,
    ],
    ids=["split", "folds", "undersample", "oversample"],
)
def test_sampling_depends_on_seed_but_not_input_order(spark, draw):
    df = make_feature_matrix(spark, 700, 300)
    df = df.union(df.withColumn("quantity", F.col("quantity") % 40))
    shuffled = df.repartition(5).sortWithinPartitions(F.desc("list_price"))
    baseline = to_sorted_tuples(draw(df, 42))
    assert baseline == to_sorted_tuples(draw(shuffled, 42))
    assert baseline != to_sorted_tuples(draw(df, 43))


@pytest.mark.usefixtures("many_partitions")
def test_hot_key_rows_are_split_proportionally(spark):
    key = F.when(F.hash("sub_order_no") % 2 == 0, "hot").otherwise(
        F.col("sub_order_no")
    )
    df = orders(spark, 6000, 4000).withColumn("sub_order_no", key)
    split = split_stratified(df, {"test": 0.2}, 42).toPandas()
    is_test = split["split"] == "test"
    assert is_test.sum() == 2000
    assert is_test[split["sub_order_no"] == "hot"].mean() == pytest.approx(
        0.2, abs=0.01
    )


def test_systematic_sample_meets_quota_for_a_trillion_rows(spark):
    size = 10**12
    tail_df = spark.range(size - 1000, size).selectExpr("id AS position", "0 AS is_rto")
    marked = mark_systematic_sample(IndexedRows(tail_df, {0: size}), {0: size // 5})
    assert marked.rows.where("taken").count() == 200


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_split_jobs_preserve_all_rows(spark, request, data):
    data = request.getfixturevalue(data)
    expected = run_sql(data, preparation_sql.FEATURE_MATRIX).select(
        ["sub_order_no", "is_rto"]
    )
    for job in (preparation.stratified_split, preparation.validation_split):
        df = job(spark, data)
        assert_same_rows(df.drop("split"), expected)
        assert df.where("split = 'test'").count() == -(-expected.num_rows // 5)

    folds = preparation.stratified_folds(spark, data)
    assert_same_rows(folds.drop("fold"), expected)
    sizes = folds.toPandas().groupby(["is_rto", "fold"]).size().unstack()
    assert sizes.shape == (2, 5) and (sizes.max(axis=1) - sizes.min(axis=1) <= 1).all()

    sampled = Counter(to_sorted_tuples(preparation.undersample_majority(spark, data)))
    original = Counter(tuple(row.values()) for row in expected.to_pylist())
    minority_size = min(Counter(expected["is_rto"].to_pylist()).values())
    assert not sampled - original
    assert Counter(label for _, label in sampled.elements()) == {
        0: minority_size,
        1: minority_size,
    }


def test_split_assignment_is_uncorrelated_with_features(spark, medium_data):
    df = split_stratified(
        preparation.feature_matrix(spark, medium_data), {"test": 0.2}, 42
    )
    job_df = preparation.stratified_split(spark, medium_data)
    assert to_sorted_tuples(df, *job_df.columns) == to_sorted_tuples(job_df)
    pdf = df.toPandas()
    assert pdf[FEATURES].rank().corrwith(pdf["split"] == "test").abs().max() < 0.04


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_smote_interpolates_toward_one_of_five_nearest_neighbors(spark, request, data):
    data = request.getfixturevalue(data)
    balanced = preparation.smote_oversample(spark, data)
    original = run_sql(data, preparation_sql.FEATURE_MATRIX)
    assert_same_rows(
        balanced.where("NOT is_synthetic").select(*original.column_names), original
    )

    pdf = balanced.toPandas()
    assert pdf["is_rto"].mean() == 0.5
    synthetic = pdf[pdf["is_synthetic"]]
    minority = pdf[
        ~pdf["is_synthetic"] & (pdf["is_rto"] == synthetic["is_rto"].iloc[0])
    ]
    points = minority[FEATURES].to_numpy()
    keys = minority["sub_order_no"].to_numpy()
    is_integer = np.isin(FEATURES, INTEGER_INPUTS + CATEGORY_CODES)

    def is_valid_interpolation(row: pd.Series, i: int, j: int) -> bool:
        distances = np.linalg.norm(points - points[i], axis=1)
        interpolated = points[i] + row["step"] * (points[j] - points[i])
        expected = np.where(is_integer, np.trunc(interpolated), interpolated)
        is_neighbor = distances[j] <= np.sort(distances)[5] * (1 + 1e-12)
        return (
            i != j
            and is_neighbor
            and np.allclose(row[FEATURES].astype(float), expected)
        )

    assert synthetic["step"].between(0, 1, inclusive="left").all()
    for _, row in synthetic.iterrows():
        bases = np.flatnonzero(keys == row["sub_order_no"])
        neighbors = np.flatnonzero(keys == row["neighbor_order_no"])
        assert any(is_valid_interpolation(row, i, j) for i in bases for j in neighbors)


@pytest.mark.parametrize(
    ("sizes", "ratio", "expected"),
    [
        ((59, 45), 1.0, (59, 59)),
        ((6, 40), 1.0, (40, 40)),
        ((40, 5), 1.0, (40, 5)),
        ((41, 10), 0.5, (41, 20)),
        ((41, 30), 0.5, (41, 30)),
        ((40, 0), 1.0, (40, 0)),
    ],
)
def test_oversampling_reaches_target_ratio_without_dropping_rows(
    spark, sizes, ratio, expected
):
    counts = Counter(
        to_sorted_tuples(
            oversample(make_feature_matrix(spark, *sizes), 42, ratio).rows, "is_rto"
        )
    )
    assert (counts[0,], counts[1,]) == expected


@pytest.mark.parametrize(
    ("sizes", "kept"), [((30, 0), 30), ((8, 8), 16), ((3, 20), 6), ((0, 0), 0)]
)
def test_undersampling_applies_only_to_two_imbalanced_classes(spark, sizes, kept):
    assert undersample(orders(spark, *sizes), 42).rows.count() == kept


@pytest.mark.parametrize("size", [1000, 3 * 10**9, 10**13])
def test_systematic_sample_uses_decimals_only_beyond_64_bits(spark, capsys, size):
    quota = size // 5 + 1
    positions = range(size - 200, size)
    df = spark.range(size - 200, size).selectExpr("id", "id AS position", "0 AS is_rto")
    marked = mark_systematic_sample(IndexedRows(df, {0: size}), {0: quota}).rows
    expected = [
        (n, n - n * quota // size, n * quota % size + quota >= size) for n in positions
    ]
    assert to_sorted_tuples(marked, "id", "position", "taken") == expected
    marked.explain()
    assert ("decimal" in capsys.readouterr().out) == (size == 10**13)
