"""Convert parsed exports to typed rows and load them into one table per feed."""

from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from returnrisk.functions.numbers import PLAIN_DECIMAL, parse_decimal, parse_whole
from returnrisk.operators.joins import broadcast_if_small
from returnrisk.operators.staging import checkpoint, repartition_if_small, stage
from returnrisk.schemas import BIGINT, BOOLEAN, DOUBLE, FEEDS, TEXT, TIMESTAMP, schema
from returnrisk.sources import storage
from returnrisk.sources.exports import (
    HEADER,
    LOADED,
    REJECTED,
    parse_exports,
    replace_null_tokens,
)
from returnrisk.sources.loads import CompactedTable, LoadFolder, to_path_segment
from returnrisk.sources.tables import create_literal_table

# Sellers append notes to these headers, so they are matched by prefix.
PREFIXED_HEADERS = ("supplier_listed_price", "supplier_discounted_price")

# Files without a header row can introduce any number of column names. Only a feed's most frequent
# names become columns; the remaining values are stored as an array of name-value pairs.
MAX_FEED_COLUMNS = 1000
EXTRA_VALUES_COLUMN = "other values"
# Appended to empty or conflicting headers. Cleaned headers have no spaces, so it cannot collide.
RENAMED_SUFFIX = " (exported)"

LOADED_FILES = schema(
    file_id=BIGINT,
    feed=TEXT,
    file_name=TEXT,
    listed_at=TIMESTAMP,
    digest=TEXT,
    arrived=BOOLEAN,
    rows_loaded=BIGINT,
    rows_rejected=BIGINT,
)
REJECTED_RECORDS = schema(file_id=BIGINT, feed=TEXT, text=TEXT)

# Columns that trace each row of a feed table back to its source file.
LINEAGE_COLUMNS = ("file_id", "loaded_at")

# Keys used to deduplicate files.
FILE_NAME_KEYS = ("feed", "file_name")
FILE_NAME_AND_DIGEST_KEYS = ("feed", "file_name", "digest")


def read_feed(files: DataFrame, feed: str) -> DataFrame:
    """Read the typed rows of a declared feed directly from its export files."""
    return extract_feed_rows(parse_feed(files, feed), FEEDS[feed])


def parse_feed(files: DataFrame, feed: str) -> DataFrame:
    """Parse one feed's files into records."""
    feed_files = files.filter(F.col("feed") == feed).select(
        "file_id", "feed", "content"
    )
    return parse_exports(repartition_if_small(feed_files))


def extract_feed_rows(
    records: DataFrame,
    declared: StructType,
    undeclared: Sequence[tuple[str, str]] = (),
    kept: Sequence[str] = ("file_id",),
    keep_others: bool = False,
) -> DataFrame:
    """Select the ``kept``, ``declared`` and ``undeclared`` (name, type) columns of loaded records.

    Columns are matched by header name. Missing columns and unparseable numbers become null. Values
    under other headers are dropped, or collected in a final column if ``keep_others`` is set.
    """
    names = [*declared.names, *(name for name, _ in undeclared)]
    # Drop the other records by exploding a null or single-element array. A filter would be pushed
    # down below the parser, which would then split every record twice.
    loaded_values = F.when(F.col("kind") == LOADED, F.array("values"))
    loaded = records.select(*kept, "header", F.explode(loaded_values).alias("values"))
    cells = F.arrays_zip("header", "values").cast(
        "array<struct<name: string, value: string>>"
    )
    extra_values = F.filter(
        cells, lambda cell: ~F.array_contains(F.lit(names), cell["name"])
    )
    extra_cols = [extra_values.alias(EXTRA_VALUES_COLUMN)] if keep_others else []
    fields = (
        _get_field(name, name in declared.names).alias(f"_{i}")
        for i, name in enumerate(names)
    )
    raw = loaded.select(*kept, *fields, *extra_cols)

    values = {name: replace_null_tokens(F.col(f"_{i}")) for i, name in enumerate(names)}
    typed_cols = [
        _cast_field(values[field.name], field.dataType).alias(field.name)
        for field in declared
    ]
    for name, dtype in undeclared:
        is_valid_name = name and name not in kept
        typed_cols.append(
            values[name]
            .try_cast(dtype)
            .alias(name if is_valid_name else name + RENAMED_SUFFIX)
        )
    return raw.select(
        *kept, *typed_cols, *([EXTRA_VALUES_COLUMN] if keep_others else [])
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the raw records that have more fields than their header."""
    return records.filter(F.col("kind") == REJECTED).select(*REJECTED_RECORDS.names)


def infer_columns(records: DataFrame) -> DataFrame:
    """Infer the narrowest type for each feed column that fits its values across all files."""
    is_header = F.col("kind") == HEADER
    cells = records.select(
        "feed",
        F.when(is_header, F.col("file_id")).alias("header_of"),
        F.inline(F.when(F.col("kind") != REJECTED, F.arrays_zip("header", "values"))),
    )
    value = F.when(F.col("header_of").isNull(), replace_null_tokens(F.col("values")))
    cell_types = cells.withColumn("value", value).select(
        "feed",
        F.col("header").alias("column_name"),
        "header_of",
        F.when(F.col("value").rlike(r"^ *[+-]?\d{1,18} *\z"), "bigint")
        .when(
            F.col("value").rlike(rf"^ *{PLAIN_DECIMAL}(?:[eE][+-]?\d+)? *\z"), "double"
        )
        .when(F.col("value").rlike(r"(?i)^ *(?:true|false) *\z"), "boolean")
        .when(F.col("value").isNotNull(), "string")
        .alias("shape"),
    )
    type_counts = cell_types.groupBy("feed", "column_name", "shape").agg(
        F.count_distinct("header_of").alias("files"),
        F.count("shape").alias("filled_values"),
    )
    observed_types = F.collect_set("shape")
    inferred_type = (
        F.when(F.size(observed_types) == 1, F.get(observed_types, 0))
        .when(
            F.forall(observed_types, lambda dtype: dtype.isin("bigint", "double")),
            "double",
        )
        .otherwise("string")
    )
    return type_counts.groupBy("feed", "column_name").agg(
        inferred_type.alias("inferred_type"),
        F.sum("files").alias("files"),
        F.sum("filled_values").alias("filled_values"),
    )


class FeedTables:
    """Manage the per-feed tables, the rejected records and the log of ingested files.

    A feed's table has its ``declared`` columns, if any, plus the other columns found in its files.
    """

    def __init__(
        self, spark: SparkSession, path: str, declared: Mapping[str, StructType] = FEEDS
    ) -> None:
        self.folder = LoadFolder(spark, path)
        self.declared = declared
        self._files = CompactedTable(self.folder, "files", LOADED_FILES)

    def names(self) -> list[str]:
        """List the feeds that have a table."""
        folders = storage.list_names(self.folder.spark, f"{self.folder.path}/feeds")
        feeds = (
            unquote(folder.removeprefix("feed-")).strip("\0") for folder in folders
        )
        return [feed for feed in feeds if self.has(feed)]

    def has(self, feed: str) -> bool:
        """Check whether any file has been loaded for a feed."""
        return bool(self.folder.loads_of(self._table_name(feed)))

    def table(self, feed: str) -> DataFrame:
        """Read all rows loaded for a feed, with their source ``file_id`` and ``loaded_at``."""
        table_name = self._table_name(feed)
        first_load, *later_loads = self.folder.loads_of(table_name)
        initial = self.folder.read(table_name, loads=[first_load])
        if not later_loads:
            return initial
        # Only the first load can have inferred types. Widen them to string to match later loads.
        appended = self.folder.read(table_name, loads=later_loads)
        return initial.to(schema(initial.schema, appended.schema)).unionByName(
            appended, allowMissingColumns=True
        )

    def files(self) -> DataFrame:
        """Return the ingested files with their loaded and rejected record counts."""
        return self._files.read()

    def rejected(self) -> DataFrame:
        """Return the records rejected during parsing."""
        return self.folder.read("rejected", REJECTED_RECORDS)

    def replace(self, files: DataFrame) -> list[str]:
        """Overwrite all previous loads with these files and return the feeds that have a table.

        The type of each undeclared column is inferred from all of its values.
        """
        return self._load(
            "all-files", _with_digest(repartition_if_small(files)), replace=True
        )

    def append(
        self, load_name: str, files: DataFrame, dedup_keys: Sequence[str]
    ) -> None:
        """Append the earliest file for each ``dedup_keys`` value that has not been loaded yet.

        Undeclared columns stay strings, because a later file could conflict with an inferred type.
        """
        arrived = files.filter(F.col("content").isNotNull())
        earliest_id = F.min_by("file_id", F.struct("listed_at", "file_id")).alias(
            "file_id"
        )
        # Deduplicate on names and digests only, to avoid shuffling file contents.
        new_ids = checkpoint(
            _with_digest(arrived)
            .groupBy(*dedup_keys)
            .agg(earliest_id)
            .join(self.files().filter("arrived"), list(dedup_keys), "left_anti")
            .select("file_id")
        )
        if not new_ids.isEmpty():
            new_files = repartition_if_small(arrived).join(
                broadcast_if_small(new_ids), "file_id", "left_semi"
            )
            self._load(load_name, _with_digest(new_files), replace=False)

    def _load(self, load_name: str, files: DataFrame, replace: bool) -> list[str]:
        # Sorting files clusters each feed's records in adjacent pages for data skipping. A
        # partitioned write would sort the parsed records, which are many times the files' size.
        records = stage(parse_exports(files.sortWithinPartitions("feed")))
        undeclared_by_feed = _find_undeclared_columns(
            records, self.declared, infer_types=replace
        )
        tables = {}
        for feed, columns in undeclared_by_feed.items():
            tables[self._table_name(feed)] = extract_feed_rows(
                records.filter(F.col("feed") == feed).withColumnRenamed(
                    "listed_at", "loaded_at"
                ),
                self.declared.get(feed, schema()),
                sorted(columns[:MAX_FEED_COLUMNS]),
                LINEAGE_COLUMNS,
                keep_others=len(columns) > MAX_FEED_COLUMNS,
            )
        tables["rejected"] = get_rejected_records(records)
        file_stats = _count_records(records)
        tables |= (
            {self._files.name: file_stats}
            if replace
            else self._files.adding(file_stats)
        )
        self.folder.write(load_name, tables, replace)
        return list(undeclared_by_feed)

    @staticmethod
    def _table_name(feed: str) -> str:
        return f"feeds/feed-{to_path_segment(feed)}"


def build_manifest(loaded_files: DataFrame) -> DataFrame:
    """Return each file's load status and record counts, with its feed's total row count."""
    totals = checkpoint(
        loaded_files.groupBy("feed").agg(F.sum("rows_loaded").alias("table_rows"))
    )
    return loaded_files.join(broadcast_if_small(totals), "feed").select(
        "file_id",
        "feed",
        F.when(F.col("arrived"), "loaded").otherwise("missing").alias("status"),
        "rows_loaded",
        "rows_rejected",
        "table_rows",
    )


def compute_daily_growth(listing: DataFrame, loaded_files: DataFrame) -> DataFrame:
    """Count loaded and skipped files, added rows and cumulative rows by feed and listing date."""
    day = F.to_date("listed_at").alias("load_date")
    listed = listing.groupBy("feed", day).agg(
        F.count_distinct("file_id").alias("files_listed")
    )
    loaded = loaded_files.groupBy("feed", day).agg(
        F.count_if("arrived").alias("files_loaded"),
        F.sum("rows_loaded").alias("rows_added"),
    )
    daily_counts = listed.join(loaded, ["feed", "load_date"], "left").fillna(0)
    cumulative_window = Window.partitionBy("feed").orderBy("load_date")
    return daily_counts.select(
        "feed",
        "load_date",
        "files_loaded",
        (F.col("files_listed") - F.col("files_loaded")).alias("files_skipped"),
        "rows_added",
        F.sum("rows_added").over(cumulative_window).alias("table_rows"),
    )


def _count_records(records: DataFrame) -> DataFrame:
    """Count the loaded and rejected records in each file."""
    file_cols = ("file_id", "feed", "file_name", "listed_at", "arrived")
    kind_by_column = {"rows_loaded": LOADED, "rows_rejected": REJECTED}
    # ``max`` on a string column forces a sort-based aggregation, so count the records first.
    partial_counts = records.groupBy(*file_cols, "digest").agg(
        *(
            F.count_if(F.col("kind") == kind).alias(name)
            for name, kind in kind_by_column.items()
        )
    )
    sums = (F.sum(name).alias(name) for name in kind_by_column)
    return partial_counts.groupBy(*file_cols).agg(
        *sums, F.max("digest").alias("digest")
    )


def _with_digest(files: DataFrame) -> DataFrame:
    """Add a SHA-256 ``digest`` of ``content``, unless the reader supplied a whole-file digest."""
    content_hash = F.sha2("content", 256)
    digest = (
        F.coalesce("digest", content_hash)
        if "digest" in files.columns
        else content_hash
    )
    return files.withColumn("digest", digest)


def _get_field(name: str, is_declared: bool) -> Column:
    header = F.col("header")
    if is_declared and name in PREFIXED_HEADERS:
        position = F.array_position(
            F.transform(header, lambda col: col.startswith(name)), True
        )
    else:
        position = F.array_position(header, name)
    return F.get("values", position.cast("int") - 1)


def _cast_field(text: Column, kind: DataType) -> Column:
    if kind == DOUBLE:
        return parse_decimal(text)
    if kind == BIGINT:
        return parse_whole(text)
    return text.try_cast(kind)


def _find_undeclared_columns(
    records: DataFrame, declared: Mapping[str, StructType], infer_types: bool
) -> dict[str, list[tuple[str, str]]]:
    """Return the names and types of the undeclared columns for each feed that has a header.

    Columns are ordered by descending file count and limited to ``MAX_FEED_COLUMNS + 1`` per feed.
    """
    name = F.col("column_name")
    canonical_name = F.regexp_replace(
        name, f"(?s)^({'|'.join(PREFIXED_HEADERS)}).*", "$1"
    )
    is_declared = F.lit(False)
    for feed, feed_schema in declared.items():
        is_declared |= (F.col("feed") == feed) & canonical_name.isin(feed_schema.names)

    headers = records.filter(F.col("kind") == HEADER).withColumn(
        "column_name", F.explode("header")
    )
    counts = headers.groupBy(
        "feed", F.when(~is_declared, name).alias("column_name")
    ).count()
    frequency_window = Window.partitionBy("feed").orderBy(
        name.isNull(), F.desc("count"), name
    )
    ranked = counts.select(
        "feed", F.row_number().over(frequency_window).alias("rank"), name
    )
    top_headers = sorted(ranked.filter(F.col("rank") <= MAX_FEED_COLUMNS + 1).collect())
    undeclared = [
        (feed, header) for feed, _, header in top_headers if header is not None
    ]

    types = {}
    if infer_types and undeclared:
        key_schema = schema(feed=TEXT, column_name=TEXT)
        undeclared_keys = create_literal_table(
            records.sparkSession, undeclared, key_schema
        )
        inferred = infer_columns(
            records.filter(F.col("feed").isin(list(dict(undeclared))))
        )
        rows = inferred.join(
            undeclared_keys, undeclared_keys.columns, "left_semi"
        ).collect()
        types = {
            (row["feed"], row["column_name"]): row["inferred_type"] for row in rows
        }
    undeclared_by_feed: dict[str, list[tuple[str, str]]] = {
        feed: [] for feed, *_ in top_headers
    }
    for feed, header in undeclared:
        undeclared_by_feed[feed].append((header, types.get((feed, header), "string")))
    return undeclared_by_feed
