"""Jobs that ingest CSV exports and inspect and clean the loaded tables."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from returnrisk.config import DEFAULTS, Settings
from returnrisk.features.cleaning import clean_table
from returnrisk.operators.staging import repartition_if_small
from returnrisk.plans.inputs import JobInputs
from returnrisk.schemas import BIGINT, DOUBLE, TABLE_TO_FEED, FEEDS, INT, TEXT, schema
from returnrisk.sources import feeds
from returnrisk.sources.exports import parse_exports
from returnrisk.sources.tables import (
    describe_tables,
    get_first_rows,
    create_literal_table,
    union_all,
)

__all__ = [
    "ingest_manifest",
    "append_new_files",
    "read_order_files",
    "read_shipment_files",
    "rejected_export_records",
    "infer_feed_schemas",
    "explore_loaded_feeds",
    "table_info",
    "table_preview",
    "status_distribution",
    "adhoc_sql",
    "clean_shipments",
    "clean_consignments",
]

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5
MAX_LOGGED_MISSING_FILES = 100

FEED_PREVIEW = schema(
    feed=TEXT,
    column_name=TEXT,
    preview_row=INT,
    column_type=TEXT,
    column_count=INT,
    row_count=BIGINT,
    number_value=DOUBLE,
    text_value=TEXT,
)

# Pre-aggregate both sides by join key so that duplicate keys multiply counts instead of rows.
RETURNS_VS_COURIER_FAILURES = """
    WITH line_counts AS (
        SELECT sub_order_no, count(*) AS copies FROM order_lines GROUP BY 1
    ), report_counts AS (
        SELECT sub_order_num,
               lower(state) AS state,
               count(*) AS reports,
               count(CASE WHEN lower(order_status) IN ('return', 'rto', 'cancelled') THEN 1 END)
                   AS returns
        FROM shipments
        GROUP BY 1, 2
    ), marketplace AS (
        SELECT /*+ MERGE(line_counts) */ state,
               CAST(sum(copies * reports) AS BIGINT) AS reports,
               CAST(sum(copies * returns) AS BIGINT) AS returns
        FROM line_counts JOIN report_counts ON sub_order_no = sub_order_num
        GROUP BY 1
    ), courier AS (
        SELECT lower(receiver_state) AS state,
               count(*) AS parcels,
               count(CASE WHEN failed THEN 1 END) AS failed_parcels
        FROM consignments
        GROUP BY 1
    )
    SELECT state, reports, returns, parcels, failed_parcels
    FROM marketplace JOIN courier USING (state)
"""


def ingest_manifest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load every listed export into its feed's table, and report row counts per file.

    Missing files are skipped with a warning, records with too many fields are rejected, and a
    rerun overwrites the tables.
    """
    inputs = JobInputs(spark, data_dir, settings)
    tables = inputs.feed_tables()
    if loaded_tables := _load_listed_exports(inputs, tables):
        inputs.workspace.report("feed_tables", describe_tables(loaded_tables))
    return feeds.build_manifest(tables.files())


def explore_loaded_feeds(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    sql: str | None = None,
) -> DataFrame:
    """Load every raw feed and preview its columns, types, size and first five rows.

    Schemas are inferred from the normalized headers and the values. The result has one row per
    previewed cell, or one per column for an empty table. If ``sql`` is given, return that query's
    result instead, with each table registered as a temporary view named after its feed.
    """
    inputs = JobInputs(spark, data_dir, settings)
    raw_tables = feeds.FeedTables(
        spark, inputs.workspace.path("feeds_as_exported"), declared={}
    )
    tables = {
        feed: df.drop(*feeds.LINEAGE_COLUMNS)
        for feed, df in _load_listed_exports(inputs, raw_tables).items()
    }
    if sql is not None:
        return _run_sql(spark, sql, tables)
    previews = (_preview_cells(feed, df) for feed, df in tables.items())
    return union_all([create_literal_table(spark, [], FEED_PREVIEW), *previews])


def append_new_files(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    since: date | None = None,
    through: date | None = None,
) -> DataFrame:
    """Append exports whose file names have not been loaded yet, and report daily totals.

    A daily run passes its date as both ``since`` and ``through`` to avoid reading the contents of
    older files. Without these bounds, all outstanding days are backfilled in one pass.
    """
    inputs = JobInputs(spark, data_dir, settings)
    tables = inputs.feed_tables()
    files = inputs.export_files()
    listed_date = F.to_date("listed_at")
    files = files.filter(listed_date <= through) if through else files
    recent_files = files.filter(listed_date >= since) if since else files
    tables.append(f"through-{through or 'latest'}", recent_files, feeds.FILE_NAME_KEYS)
    return feeds.compute_daily_growth(files, tables.files())


def read_order_files(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read order exports into typed rows, handling varied headers, quoting and line endings."""
    inputs = JobInputs(spark, data_dir, settings)
    return read_feed_files(inputs, "orders")


def read_shipment_files(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read shipment exports into typed rows. PIN codes remain strings to preserve leading zeros."""
    inputs = JobInputs(spark, data_dir, settings)
    return read_feed_files(inputs, "shipments")


def read_feed_files(inputs: JobInputs, feed: str) -> DataFrame:
    """Read a feed with its declared schema, saving rejected records to ``rejected/<feed>``."""
    # Parsing twice is cheaper than persisting the parsed records, which are larger than the files.
    records = feeds.parse_feed(inputs.export_files(), feed)
    inputs.workspace.save(f"rejected/{feed}", feeds.get_rejected_records(records))
    return feeds.extract_feed_rows(records, FEEDS[feed])


def rejected_export_records(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the records rejected during ingestion so that they can be corrected upstream."""
    inputs = JobInputs(spark, data_dir, settings)
    return feeds.get_rejected_records(_parse_all_exports(inputs))


def infer_feed_schemas(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Infer each feed's column types from all of its files."""
    inputs = JobInputs(spark, data_dir, settings)
    return feeds.infer_columns(_parse_all_exports(inputs))


def table_info(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    tables: Sequence[str] = tuple(TABLE_TO_FEED),
) -> DataFrame:
    """List the columns, types and row counts of the order, shipment and courier tables.

    Pass ``tables`` to describe other tables in the data directory or any ingested feed.
    """
    inputs = JobInputs(spark, data_dir, settings)
    return describe_tables({name: inputs.table_as_stored(name) for name in tables})


def table_preview(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    table: str = "consignments",
) -> DataFrame:
    """Return the first five rows of a table or ingested feed, sorted by all columns in order."""
    inputs = JobInputs(spark, data_dir, settings)
    return get_first_rows(inputs.table(table), PREVIEW_ROWS)


def status_distribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count shipment rows by raw status, as a first sanity check after ingestion."""
    inputs = JobInputs(spark, data_dir, settings)
    shipments = inputs.table("shipments")
    return shipments.groupBy("order_status").agg(F.count("*").alias("shipment_rows"))


def adhoc_sql(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    sql: str = RETURNS_VS_COURIER_FAILURES,
) -> DataFrame:
    """Run Spark SQL over ``order_lines``, ``shipments``, ``consignments`` and any ingested feed.

    The default query compares returns with courier delivery failures by state.
    """
    inputs = JobInputs(spark, data_dir, settings)
    names = {*TABLE_TO_FEED, *inputs.feed_tables().names()}
    return _run_sql(
        spark, sql, {name: inputs.table(name) for name in names if inputs.has(name)}
    )


def clean_shipments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply the cleaning policy to shipments and flag imputed values."""
    inputs = JobInputs(spark, data_dir, settings)
    shipments = inputs.table("shipments").drop("loaded_at")
    return clean_table(shipments, settings.cleaning, mark_filled=True)


def clean_consignments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply the cleaning policy to consignments: parse dates, pad PIN codes and impute nulls."""
    inputs = JobInputs(spark, data_dir, settings)
    return clean_table(inputs.table("consignments"), settings.cleaning)


def _parse_all_exports(inputs: JobInputs) -> DataFrame:
    files = inputs.export_files().select("file_id", "feed", "content")
    return parse_exports(repartition_if_small(files))


def _load_listed_exports(
    inputs: JobInputs, tables: feeds.FeedTables
) -> dict[str, DataFrame]:
    """Load all exports anew. Each missing file gets a warning in ``reports/missing_files``."""
    loaded_feeds = tables.replace(inputs.export_files())
    file_cols = ("file_id", "feed", "file_name")
    warning = F.format_string(
        "file %d of feed %s never came and is skipped: %s", *file_cols
    )
    missing_files = (
        tables.files()
        .filter(~F.col("arrived"))
        .select(*file_cols, warning.alias("warning"))
    )
    report = inputs.workspace.save_json("reports/missing_files", missing_files)
    if messages := [
        row["warning"]
        for row in report.orderBy("file_id").take(MAX_LOGGED_MISSING_FILES)
    ]:
        report_path = inputs.workspace.path("reports/missing_files")
        log.warning(
            "files are missing, and %s lists them all:\n  %s",
            report_path,
            "\n  ".join(messages),
        )
    return {feed: tables.table(feed) for feed in loaded_feeds}


def _run_sql(
    spark: SparkSession, sql: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    for name, df in tables.items():
        df.createOrReplaceTempView(f"`{name.replace('`', '``')}`")
    return spark.sql(sql)


def _preview_cells(feed: str, table: DataFrame) -> DataFrame:
    """Unpivot a table's first records to one row per cell, with columns ordered by name."""
    columns = sorted(
        (name.removesuffix(feeds.RENAMED_SUFFIX), dtype, f"_{index}")
        for index, (name, dtype) in enumerate(table.dtypes)
    )
    aliased_df = table.toDF(*(f"_{index}" for index in range(len(columns))))
    head_df = get_first_rows(
        aliased_df.select(*(alias for *_, alias in columns)), PREVIEW_ROWS
    )
    row_number = F.row_number().over(
        Window.orderBy(*map(F.asc_nulls_last, head_df.columns))
    )
    preview_df = head_df.withColumns({"feed": F.lit(feed), "preview_row": row_number})
    row_count_df = table.agg(F.lit(feed).alias("feed"), F.count("*").alias("row_count"))

    def build_cell_struct(name: str, dtype: str, alias: str) -> Column:
        is_numeric = dtype in ("bigint", "double")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("column_type"),
            (F.col(alias) if is_numeric else F.lit(None))
            .cast(DOUBLE)
            .alias("number_value"),
            (F.lit(None) if is_numeric else F.col(alias))
            .cast(TEXT)
            .alias("text_value"),
        )

    return row_count_df.join(preview_df, "feed", "left").select(
        "feed",
        "row_count",
        F.zeroifnull("preview_row").alias("preview_row"),
        F.lit(len(columns)).alias("column_count"),
        F.inline(F.array(*(build_cell_struct(*column) for column in columns))),
    )
