"""Command-line interface: ``python -m returnrisk JOB --data-dir FOLDER``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from returnrisk.config import DEFAULTS, Settings
from returnrisk.plans import (
    courier,
    evaluation,
    features,
    ingestion,
    labeling,
    preparation,
    reports,
    scoring,
    stages,
    streams,
    training,
)
from returnrisk.session import build_session
from returnrisk.sources.csv import write_csv

_JOB_MODULES = (
    stages,
    ingestion,
    labeling,
    features,
    courier,
    reports,
    preparation,
    training,
    evaluation,
    scoring,
    streams,
)
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in _JOB_MODULES for name in module.__all__
}

# Options that override settings, and options forwarded to jobs with a matching parameter.
_SETTING_OPTIONS = ("work_dir", "exports_dir", "model_dir", "states", "sample_size")
_JOB_OPTIONS = ("stage", "sql", "table", "tables", "since", "through")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and either write its result or show the first rows."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("returnrisk").setLevel(logging.INFO)

    job = JOBS[args.job]
    job_params = inspect.signature(job).parameters
    job_kwargs = _get_provided_options(args, _JOB_OPTIONS)
    for name in job_kwargs.keys() - job_params.keys():
        parser.error(f"{args.job} takes no --{name}")
    try:
        settings = Settings.from_yaml(args.config) if args.config else DEFAULTS
        settings = replace(settings, **_get_provided_options(args, _SETTING_OPTIONS))
    except (OSError, TypeError, ValueError) as error:
        parser.error(f"bad settings: {error}")

    result = job(build_session(), args.data_dir, settings, **job_kwargs)
    if args.output is None:
        result.show(args.rows, truncate=60)
    elif args.format == "csv":
        write_csv(result, args.output, mode="errorifexists")
    else:
        result.write.format(args.format).save(args.output)


def _get_provided_options(args: argparse.Namespace, names: Sequence[str]) -> dict:
    return {
        name: getattr(args, name) for name in names if getattr(args, name) is not None
    }


def _build_parser() -> argparse.ArgumentParser:
    summaries = [
        f"  {name:<26}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    ]
    parser = argparse.ArgumentParser(
        prog="returnrisk",
        description="Return-risk analytics for marketplace orders.",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    add_arg = parser.add_argument
    add_arg("job", choices=JOBS, metavar="JOB", help="one of the jobs below")
    add_arg("--data-dir", required=True, help="folder of the source tables")
    add_arg("--config", help="YAML file of settings")
    add_arg("--work-dir", help="folder for saved tables, models and reports")
    add_arg(
        "--exports-dir", help="folder of CSV exports, with a subfolder for each feed"
    )
    add_arg("--model-dir", help="trained bundle to score with")
    add_arg(
        "--states",
        nargs="*",
        help="the dashboard's selection; none at all keeps every state",
    )
    add_arg("--sample-size", type=int, help="orders to display, 5 to 20")
    add_arg(
        "--stage", choices=stages.STAGES, help="run_all_stages: run this stage alone"
    )
    add_arg("--sql", help="adhoc_sql, explore_loaded_feeds: the statement")
    add_arg("--table", help="table_preview: the table or ingested feed")
    add_arg("--tables", nargs="+", help="table_info: the tables or ingested feeds")
    add_arg(
        "--since",
        type=date.fromisoformat,
        help="append_new_files: the first day to load",
    )
    add_arg(
        "--through",
        type=date.fromisoformat,
        help="append_new_files: the last day to load",
    )
    add_arg("--output", help="new folder for the whole result")
    add_arg(
        "--format",
        choices=("parquet", "csv", "json"),
        default="parquet",
        help="of --output",
    )
    add_arg("--rows", type=int, default=30, help="rows to show without --output")
    return parser
