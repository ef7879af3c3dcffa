"""Tests that the distributed operators return exact results and handle data skew."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from returnrisk.operators import joins
from returnrisk.operators.concurrency import run_together
from returnrisk.operators.ordering import number_rows, add_running_totals
from returnrisk.operators.quantiles import medians, compute_quantiles, value_counts
from returnrisk.operators.staging import create_scratch_dir, stage
from tests.helpers import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def largest_task_share(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def compute_checksum(df) -> tuple:
    return tuple(df.agg(F.count("*"), F.sum(F.hash(*sorted(df.columns)))).first())


class TestOrdering:
    def test_rows_are_numbered_within_groups(self, spark):
        df = spark.range(5000).select(
            (F.col("id") % 3).alias("g"), F.hash("id").alias("v")
        )
        numbered = number_rows(df, [F.desc("v")], within="g")
        result_pdf = numbered.rows.toPandas()
        assert numbered.sizes == {0: 1667, 1: 1667, 2: 1666}
        assert (
            result_pdf.groupby("g")["v"].rank(ascending=False) - 1
            == result_pdf["position"]
        ).all()

    def test_duplicate_rows_are_numbered_across_partitions(self, spark):
        duplicates_df = spark.range(0, 40_000, numPartitions=8).select(
            F.lit("same").alias("v")
        )
        numbered_df = number_rows(duplicates_df, ["v"]).rows
        assert sorted(numbered_df.toPandas()["position"]) == list(range(40_000))
        assert largest_task_share(numbered_df) <= 0.25

    def test_running_totals_with_skewed_groups(self, spark):
        group_key = (
            F.when(F.col("id") % 2 == 0, 500).otherwise(F.col("id") % 1000).alias("g")
        )
        df = spark.range(6000).select(group_key, "id", (F.col("id") % 7).alias("n"))
        result_pdf = add_running_totals(df, ["g"], [F.desc("id")], ["n"]).toPandas()
        result_pdf = result_pdf.sort_values("id", ascending=False)
        assert (result_pdf.groupby("g")["n"].cumsum() == result_pdf["n_so_far"]).all()
        assert (
            result_pdf.groupby("g")["n"].transform("sum") == result_pdf["n_total"]
        ).all()


class TestQuantiles:
    @pytest.mark.parametrize("size", [1, 2, 5, 3001])
    def test_quantiles_match_numpy(self, spark, size):
        rng = np.random.default_rng(size)
        pdf = pd.DataFrame(
            {"wide": rng.lognormal(size=size), "tied": rng.poisson(1, size)}
        )
        probabilities = {"lowest": 0.0, "q1": 0.25, "odd": 0.613, "highest": 1.0}
        counts_df = value_counts(spark.createDataFrame(pdf), list(pdf))
        for row in compute_quantiles(counts_df, ["measure"], probabilities).collect():
            expected = np.quantile(pdf[row["measure"]], list(probabilities.values()))
            assert [row[name] for name in probabilities] == pytest.approx(expected)

    def test_median_of_integers_is_interpolated(self, spark):
        df = spark.createDataFrame(
            [(v, None) for v in (1, 2, 3, 10, None)], "a int, b int"
        )
        assert medians(df, ["a", "b"]) == {"a": 2.5}


class TestJoins:
    @pytest.fixture
    def as_if_large(self, monkeypatch):
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(joins, "ROWS_PER_SALT", 1000)

    def test_small_lookup_table_is_broadcast(self, spark, capsys):
        lookup_df = spark.range(10).withColumn("v", F.col("id") * 2)
        joins.Lookup.of(lookup_df).join_to(spark.range(100), ["id"]).explain()
        assert "BroadcastHashJoin" in capsys.readouterr().out

    def test_few_rows_with_large_strings_are_not_broadcastable(self, spark):
        large_strings_df = spark.range(40).select(
            F.repeat(F.lit("x"), 1 << 20).alias("text")
        )
        assert not joins.is_broadcastable(large_strings_df)

    @pytest.mark.parametrize("hot_key", [7, -1, None], ids=["known", "unknown", "null"])
    def test_lookup_distributes_hot_key_across_partitions(
        self, spark, as_if_large, hot_key
    ):
        key = (
            F.when(F.col("id") % 2 == 0, hot_key)
            .otherwise(F.col("id") % 6000)
            .alias("k")
        )
        df = spark.range(0, 120_000, numPartitions=48).select("id", key)
        lookup_df = spark.range(5000).select(
            F.col("id").alias("k"), F.hash("id").alias("v")
        )
        joined_df = joins.Lookup.of(lookup_df).join_to(df, ["k"])
        assert compute_checksum(joined_df) == compute_checksum(
            df.join(lookup_df, "k", "left")
        )
        assert largest_task_share(joined_df) < 0.25

    def test_matching_join_handles_skew_on_either_or_both_sides(
        self, spark, as_if_large
    ):
        def make_skewed_df(value_col: str, hot_key: int):
            key = F.when(F.col("id") < 500, -1).when(F.col("id") >= 20_000, hot_key)
            df = spark.range(0, 60_000, numPartitions=1).select(
                key.otherwise(F.col("id")), "id"
            )
            return stage(df.toDF("k", value_col))

        left_df = make_skewed_df("a", 1000)
        right_df = make_skewed_df("b", 2000)
        joined_df = joins.matching_join(left_df, right_df, "k")
        assert compute_checksum(joined_df) == compute_checksum(
            left_df.join(right_df, "k")
        )
        assert largest_task_share(joined_df) < 0.25

    def test_counting_join_avoids_row_explosion_on_many_to_many_hot_key(
        self, spark, as_if_large
    ):
        key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("k")
        left_df = spark.range(300_000).select(key)
        right_df = spark.range(300_000).select(key, (F.col("id") % 2).alias("v"))
        joined_df = joins.counting_join(left_df, right_df, "k")
        row_count, match_count = joined_df.agg(F.count("*"), F.sum("copies")).first()
        assert (row_count, match_count) == (200_000 + 2, 200_000 + 100_000**2)

    def test_matching_join_fans_out_duplicate_keys_and_drops_null_keys(self, spark):
        df = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "k string")
        assert_same_rows(joins.matching_join(df, df, "k"), df.join(df, "k"))


def _make_point_clouds() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(0)
    points = rng.normal(size=(3000, 6))
    return {
        "six points": points[:6],
        "normal cloud": points,
        "huge gaps and tiny details": points * 0.01
        + rng.integers(0, 3, (3000, 6)) * 1e9,
        "heavy tails": np.exp(points * 3),
        "mostly copies": np.where(rng.random((3000, 1)) < 0.6, 1.0, points.round()),
    }


def test_scratch_dir_is_created_under_session_checkpoint_dir(spark, tmp_path):
    spark.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    spark.conf.set("spark.checkpoint.dir", str(tmp_path))
    try:
        assert create_scratch_dir(spark).startswith(f"{tmp_path}/")
    finally:
        spark.conf.unset("spark.checkpoint.dir")
        spark.conf.unset("spark.sql.legacy.setCommandRejectsSparkCoreConfs")


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert run_together(spark, [spark.range(9).count, spark.range(2).count]) == [9, 2]
    with pytest.raises(ZeroDivisionError):
        run_together(spark, [spark.range(9).count, lambda: 1 / 0])
