"""Tests that prior histories match across join strategies and large ones need a single shuffle."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from returnrisk.features.history import (
    DIMENSIONS,
    HISTORY_FEATURES,
    PRODUCT,
    with_prior_history,
)
from returnrisk.operators import joins
from returnrisk.operators.staging import stage
from returnrisk.schemas import DATE, INT, TEXT, schema
from returnrisk.sources.tables import create_literal_table

pytestmark = pytest.mark.usefixtures("many_partitions")

ORDERS = schema(
    order_date=DATE, is_rto=INT, pin=TEXT, state_clean=TEXT, product_name=TEXT
)


def make_edge_case_orders() -> list[tuple]:
    """Build orders with duplicates, null dates, and null or empty keys, both frequent and rare."""
    dates = [
        None,
        date(1, 1, 1),
        date(9999, 12, 31),
        *(date(2024, 2, day) for day in (1, 2, 3, 9)),
    ]
    orders = []
    for i in range(150):
        pin = None if i % 2 else f"{i % 22:06d}"
        state = ["", "Korvath", None][i % 3] if i < 30 else "Ashvaren"
        product = [None, "", "Cup", "cup", "Jar"][i % 5] if i < 60 else "Mug"
        orders.append((dates[i % len(dates)], int(i % 11 < 4), pin, state, product))
    return orders + orders[:10]


def brute_force_prior_history(order: tuple, orders: list[tuple]) -> tuple:
    prior_orders = [
        other for other in orders if order[0] and other[0] and other[0] < order[0]
    ]
    features = []
    for key_index in (ORDERS.names.index(dim.key) for dim in DIMENSIONS):
        key = order[key_index]
        matches = [
            other
            for other in prior_orders
            if key is not None and other[key_index] == key
        ]
        labels = [other[1] for other in matches or prior_orders]
        features += [sum(labels) / len(labels) if labels else None, len(matches)]
    return (*order, *features)


@pytest.mark.parametrize(
    "limits",
    [{}, {"BROADCAST_BYTES": 600}, {"BROADCAST_BYTES": 600, "ROWS_PER_SALT": 40}],
    ids=["small histories", "rare keys", "rare and hot keys"],
)
def test_prior_history_matches_brute_force_on_edge_cases(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(joins, name, value)
    orders = make_edge_case_orders()
    result_df = with_prior_history(create_literal_table(spark, orders, ORDERS))
    rows = result_df.select(*ORDERS.names, *HISTORY_FEATURES).collect()
    assert Counter(map(tuple, rows)) == Counter(
        brute_force_prior_history(order, orders) for order in orders
    )


def test_large_history_shuffles_once_without_increasing_hot_key_skew(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100_000)
    orders_df = spark.range(0, 120_000, numPartitions=8).select(
        F.date_from_unix_date((F.col("id") % 101).cast("int")).alias("order_date"),
        (F.col("id") % 3 == 0).cast("int").alias("is_rto"),
        F.expr("if(id % 2 = 0, 'Mug', string(id % 6000))").alias("product_name"),
    )
    staged_df = stage(orders_df)
    result_df = with_prior_history(staged_df, [PRODUCT])
    result_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1

    def max_hot_key_rows_per_task(df) -> int:
        hot_key_df = df.withColumn("task", F.spark_partition_id()).filter(
            "product_name = 'Mug'"
        )
        return max(row["count"] for row in hot_key_df.groupBy("task").count().collect())

    assert max_hot_key_rows_per_task(
        result_df.checkpoint()
    ) <= max_hot_key_rows_per_task(staged_df)
