"""Scoring returns the correct result for each request item, in submission order."""

import json
import math
from collections import defaultdict
from datetime import datetime
from pathlib import Path

import pytest
from returnrisk.plans import scoring, scoring_sql
from returnrisk.schemas import MODEL_INPUTS
from returnrisk.scoring.answers import score_orders, prescore_orders
from returnrisk.scoring.requests import ORDER_BOUNDS
from returnrisk.sources.tables import read_table
from tests.awkward import VALID_ORDER, deployed_model, request_body
from tests.helpers import read_rows, run_sql, to_sorted_tuples, write_tables


def write_score_requests(data_dir, *bodies, model=None) -> str:
    requests = [
        {"request_id": request_id, "received_at": datetime(2025, 1, 20), "body": body}
        for request_id, body in enumerate(bodies)
    ]
    return write_tables(
        data_dir, score_requests=requests, deployed_model=model or deployed_model()
    )


def test_invalid_orders_do_not_affect_valid_order_in_same_batch(spark, tmp_path):
    body = f"[{request_body(state_clean='Atlantis')}, {request_body()}, {request_body(month=13)}]"
    predictions = scoring.score_request_batches(
        spark, write_score_requests(tmp_path, body)
    )
    errors = to_sorted_tuples(predictions, "item_index", "error")
    assert errors == [(0, "unknown_category"), (1, None), (2, "invalid")]

    terms = {term["feature"]: term for term in deployed_model()}
    z = terms["intercept"]["coefficient"]
    for name in MODEL_INPUTS:
        term, value = terms[name], VALID_ORDER[name]
        value = term["categories"].index(value) if term["categories"] else value
        z += term["coefficient"] * (value - term["mean_value"]) / term["scale_value"]
    probability = predictions.filter("item_index = 1").first()["rto_probability"]
    assert probability == pytest.approx(1 / (1 + math.exp(-z)))


def test_integers_parse_exactly_up_to_int64_max(spark, tmp_path):
    max_long = 2**63 - 1
    bodies = [
        request_body(quantity=qty)
        for qty in (max_long, str(max_long), max_long + 1, 1e30)
    ]
    parsed = scoring.parse_requests(spark, write_score_requests(tmp_path, *bodies))
    quantities = to_sorted_tuples(parsed, "request_id", "quantity")
    assert quantities == [(0, max_long), (1, max_long), (2, None), (3, None)]


def test_fractional_or_overflowing_quantities_are_rejected(spark, tmp_path):
    rejected = [
        "2.00000000000000000001",
        "9007199254740992.5",
        "9.223372036854775808e18",
        "25e-1",
    ]
    accepted = {
        "2.000": 2,
        "9007199254740993.0": 2**53 + 1,
        "3e2": 300,
        "100.0": 100,
        "true": 1,
    }
    template = request_body(quantity="HERE")
    bodies = [template.replace('"HERE"', literal) for literal in (*rejected, *accepted)]
    parsed = scoring.parse_requests(spark, write_score_requests(tmp_path, *bodies))
    quantities = [
        quantity for _, quantity in to_sorted_tuples(parsed, "request_id", "quantity")
    ]
    assert quantities == [*[None] * len(rejected), *accepted.values()]


def test_incomplete_model_is_rejected(spark, tmp_path):
    data = write_score_requests(tmp_path, request_body(), model=deployed_model()[1:])
    with pytest.raises(ValueError, match="one row for each input"):
        scoring.score_request_batches(spark, data)


@pytest.mark.parametrize("data", ["medium_data", "awkward_data", "empty_data"])
def test_responses_list_predictions_in_item_order(spark, request, data):
    data = request.getfixturevalue(data)
    bodies = {
        row["request_id"]: row["body"] for row in read_rows(data, "score_requests")
    }
    expected = defaultdict(list)
    for prediction in (
        run_sql(data, scoring_sql.PREDICTIONS).sort_by("item_index").to_pylist()
    ):
        del prediction["item_index"]
        non_null_fields = {
            name: value for name, value in prediction.items() if value is not None
        }
        expected[non_null_fields.pop("request_id")].append(non_null_fields)

    responses = scoring.batch_responses(spark, data).collect()
    assert sorted(row["request_id"] for row in responses) == sorted(bodies)
    for request_id, total, scored, failed, response_json in responses:
        response, predictions = json.loads(response_json), expected[request_id]
        if predictions == [{"error": "malformed"}]:
            assert (response, total, scored, failed) == (predictions[0], 0, 0, 0)
            continue
        errors = sum("error" in prediction for prediction in predictions)
        assert (total, scored, failed) == (
            len(predictions),
            len(predictions) - errors,
            errors,
        )
        results = [pytest.approx(prediction) for prediction in predictions]
        is_list = bodies[request_id].lstrip().startswith("[")
        assert response == (
            {"predictions": results, "total": total} if is_list else results[0]
        )
