"""Tests for the CLI and YAML settings loading."""

from pathlib import Path

import pytest

from returnrisk import cli
from returnrisk.config import DEFAULTS, Settings
from returnrisk.plans import reports
from tests.helpers import assert_same_rows

EXAMPLE_SETTINGS = Path(__file__).parent.parent / "configs" / "example.yaml"


@pytest.fixture(autouse=True)
def in_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_job_applies_options_and_writes_output(spark, small_data, tmp_path):
    output_path = str(tmp_path / "result")
    options = ["--data-dir", small_data, "--states", "Korvath", "--output", output_path]
    cli.main(["state_scorecard", *options])
    expected_df = reports.state_scorecard(
        spark, small_data, Settings(states=["Korvath"])
    )
    assert_same_rows(spark.read.parquet(output_path), expected_df)


def test_prints_result_when_output_path_is_omitted(small_data, capsys):
    sql = "SELECT 'seen' FROM shipments LIMIT 1"
    cli.main(["adhoc_sql", "--data-dir", small_data, "--sql", sql])
    assert "|seen|" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("options", "message"),
    [
        (["--sql", "SELECT 1"], "takes no --sql"),
        (["--sample-size", "50"], "from 5 to 20"),
    ],
)
def test_invalid_options_exit_with_error_message(small_data, capsys, options, message):
    with pytest.raises(SystemExit):
        cli.main(["sample_orders", "--data-dir", small_data, *options])
    assert message in capsys.readouterr().err


def test_example_settings_match_defaults():
    example = Settings.from_yaml(str(EXAMPLE_SETTINGS))
    assert example.models == DEFAULTS.models
    assert example.cleaning.gaps == DEFAULTS.cleaning.gaps
    assert (example.seed, example.test_share) == (DEFAULTS.seed, DEFAULTS.test_share)


@pytest.mark.parametrize(
    "text",
    [
        "sede: 1",
        "test_share: 1.5",
        "rebalancing: magic",
        "cleaning: {gaps: {pin: guess}}",
    ],
)
def test_invalid_settings_file_raises(tmp_path, text):
    path = tmp_path / "settings.yaml"
    path.write_text(text)
    with pytest.raises((TypeError, ValueError)):
        Settings.from_yaml(str(path))
