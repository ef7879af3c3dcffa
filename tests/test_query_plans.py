"""Tests that physical query plans scale to large inputs."""

import re

import pytest

from returnrisk.features import labels
from returnrisk.modeling import splitting
from returnrisk.plans import (
    evaluation,
    features,
    ingestion,
    labeling,
    preparation,
    reports,
    scoring,
)
from returnrisk.scoring.answers import score_requests
from returnrisk.scoring.deployed import DeployedModel
from returnrisk.sources.exports import parse_exports
from returnrisk.sources.feeds import read_feed
from returnrisk.sources.tables import read_table
from tests.helpers import order_line, shipment, patch_to_crash, write_tables


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_operators(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) \w*{name}", plan, re.MULTILINE))


def columns_read(plan: str) -> list[set[str]]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


def columns_shuffled(plan: str) -> list[set[str]]:
    exchange_inputs = re.findall(r"^\(\d+\) Exchange\nInput.*", plan, re.MULTILINE)
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def test_top_products_prunes_columns_and_avoids_global_sort(spark, small_data, plan_of):
    plan = plan_of(reports.top_products(spark, small_data))
    order_line_cols, shipment_cols = columns_read(plan)
    assert order_line_cols == {"sub_order_no", "product_name"}
    assert shipment_cols == {"sub_order_num", "order_status"}
    assert "IsNotNull(sub_order_num)" in plan and "partial_sum" in plan
    assert count_operators(plan, "TakeOrderedAndProject") == 1


def test_fact_tables_are_not_broadcast_even_when_small(spark, small_data, plan_of):
    plan = plan_of(features.price_features(spark, small_data))
    assert (
        count_operators(plan, "SortMergeJoin"),
        count_operators(plan, "Broadcast"),
    ) == (1, 0)


def test_invalid_score_filters_are_pushed_down_to_scan(spark, small_data, plan_of):
    plan = plan_of(evaluation.classification_metrics(spark, small_data))
    assert "In(is_rto" in plan and "LessThanOrEqual(probability,1.0)" in plan
    assert count_operators(plan, "Exchange") == 1


def test_scoring_parses_json_once_without_shuffle_join_or_python_udf(
    spark, small_data, plan_of
):
    model = DeployedModel.from_table(read_table(spark, small_data, "deployed_model"))
    plan = plan_of(
        score_requests(read_table(spark, small_data, "score_requests"), model)
    )
    assert plan.count("parseJson") == 1
    assert [count_operators(plan, name) for name in ("Exchange", "Join", "Python")] == [
        0,
        0,
        0,
    ]


@pytest.mark.usefixtures("every_key_hot")
def test_backtest_prunes_columns_before_product_history_shuffle(
    spark, small_data, plan_of
):
    shuffles = columns_shuffled(plan_of(scoring.backtest_risk_bands(spark, small_data)))
    shuffled_cols = set().union(
        *(columns for columns in shuffles if "product_name" in columns)
    )
    assert "is_rto" in shuffled_cols
    assert not shuffled_cols & {"day_of_week", "discount_pct", "pin_rto_rate", "pin"}


def test_exports_are_parsed_without_shuffle_or_python_udf(spark, small_data, plan_of):
    files_df = read_table(spark, small_data, "csv_files")
    plan = plan_of(parse_exports(files_df))
    assert [count_operators(plan, name) for name in ("Exchange", "Python")] == [0, 0]
    assert "EqualTo(feed,orders)" in plan_of(read_feed(files_df, "orders"))


def test_labeling_joins_once_and_split_summary_does_not_sort(spark, small_data):
    with patch_to_crash(labels, "matching_join", after_calls=1), patch_to_crash(
        labels, "counting_join"
    ):
        labeling.label_orders(spark, small_data)
    with patch_to_crash(splitting, "number_rows"):
        preparation.split_summary(spark, small_data)


def test_default_adhoc_query_avoids_row_explosion_on_hot_key(spark, tmp_path):
    tables = {
        "order_lines": [order_line("A")] * 100_000,
        "shipments": [shipment("A")] * 100_000,
    }
    data_dir = write_tables(
        tmp_path, consignments=[{"receiver_state": "KORVATH"}], **tables
    )
    assert ingestion.adhoc_sql(spark, data_dir).collect() == [
        ("korvath", 10**10, 0, 1, 0)
    ]
