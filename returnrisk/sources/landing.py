"""Read CSV exports from the landing directory into rows that :mod:`.exports` can parse.

The directory has one subdirectory per feed. Files can have any name, except that Spark ignores
names starting with ``_`` or ``.``. An optional ``<file id>__`` prefix allows a redelivered file to
be stored alongside the original.
"""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, TimestampType

from returnrisk.functions.counting import checksum
from returnrisk.functions.numbers import flag
from returnrisk.operators.joins import Lookup, broadcast_if_small
from returnrisk.operators.staging import checkpoint, estimate_size_in_bytes, stage
from returnrisk.schemas import BIGINT, TEXT, TIMESTAMP, schema
from returnrisk.sources import exports, storage
from returnrisk.sources.tables import (
    create_file_stream_reader,
    create_literal_table,
    union_all,
)

# Files up to WHOLE_FILE_BYTES are read whole; larger files are split into parts of roughly
# LINES_PER_PART lines. Both paths produce the same records.
WHOLE_FILE_BYTES = 32 << 20
LINES_PER_PART = 50_000
# Files read by the same task differ in size by less than this factor.
SIZE_BUCKET_RATIO = 4.0

_BINARY_FILE = schema(
    path=TEXT, modificationTime=TimestampType(), length=BIGINT, content=BinaryType()
)
_LISTING_COLUMNS = ("file_id", "file_name", "feed", "listed_at")
_ID_PREFIX = r"^(-?\d+)__"


def scan_export_folder(
    spark: SparkSession, folder: str, paths: Sequence[str] | None = None
) -> DataFrame:
    """Read the non-empty files in ``folder``, or only those at ``paths`` if given.

    ``listed_at`` is the file's modification time. Files without an ID prefix get an ID hashed from
    their feed and name. All parts of a large file share a ``digest`` of its lines; ``digest`` is
    null for files that are read whole.
    """
    contents_df = _read_contents(spark, folder, [folder] if paths is None else paths)
    feed = F.substring_index("location", "/", 1)
    file_name = _extract_file_name()
    return contents_df.filter(F.col("location").contains("/")).select(
        F.coalesce(_extract_file_id(), F.xxhash64(feed, file_name)).alias("file_id"),
        F.regexp_replace(file_name, _ID_PREFIX, "").alias("file_name"),
        feed.alias("feed"),
        F.col("changed_at").cast(TIMESTAMP).alias("listed_at"),
        "content",
        "digest",
    )


def stream_export_paths(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``path`` of each new file, to be read with :func:`scan_export_folder`."""
    reader = create_file_stream_reader(spark, _BINARY_FILE, files_per_batch)
    return reader.load(folder, "binaryFile", recursiveFileLookup=True).select("path")


def read_listed_files(manifest_df: DataFrame, folder: str) -> DataFrame:
    """Return every file in the manifest with its content, which is null if the file is missing.

    Entries are matched by file ID, falling back to the file name within the feed's directory.
    Matching happens before any content is read.
    """
    spark = manifest_df.sparkSession
    manifest_df = manifest_df.select(*_LISTING_COLUMNS)
    # Scans skip empty files, but inputFiles() still lists them.
    paths_df = create_literal_table(
        spark, zip(_files(spark, [folder]).inputFiles()), schema(path=TEXT)
    )
    landed_df = paths_df.select(_relative_path(spark, folder, F.col("path")))
    expected_df = manifest_df.withColumn(
        "location", F.concat_ws("/", "feed", "file_name")
    )
    locations_by_id_df = (
        landed_df.join(expected_df, "location", "left_anti")
        .groupBy(_extract_file_id().alias("file_id"))
        .agg(F.min("location").alias("by_id"))
    )
    resolved_df = checkpoint(
        expected_df.join(
            landed_df.withColumn("by_name", F.col("location")), "location", "left"
        )
        .join(locations_by_id_df, "file_id", "left")
        .select(*_LISTING_COLUMNS, F.coalesce("by_id", "by_name").alias("location"))
    )

    contents_df = _read_contents(spark, folder, [folder]).join(
        broadcast_if_small(resolved_df), "location"
    )
    non_empty_df = (
        _files(spark, [folder])
        .filter(F.col("length") > 0)
        .select(*_file_metadata_columns(spark, folder))
    )
    empty_or_missing_df = resolved_df.join(non_empty_df, "location", "left_anti")
    default_content = F.when(F.col("location").isNotNull(), "")
    return contents_df.select(*_LISTING_COLUMNS, "content").union(
        empty_or_missing_df.select(*_LISTING_COLUMNS, default_content)
    )


def _files(
    spark: SparkSession, paths: Sequence[str], kind: str = "binaryFile"
) -> DataFrame:
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    return spark.read.load(escaped_paths, kind, recursiveFileLookup=True, lineSep="\n")


def _relative_path(spark: SparkSession, folder: str, uri: Column) -> Column:
    """Convert a file URI to its ``<feed>/<name>`` path relative to ``folder``."""
    depth = len(re.findall("[^/]+", storage.qualify_path(spark, folder)))
    encoded_path = F.regexp_replace(uri, f"^(?:[^/]+/+){{{depth}}}", "")
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B"))).alias(
        "location"
    )


def _file_metadata_columns(spark: SparkSession, folder: str) -> list[Column]:
    changed_at = F.col("_metadata.file_modification_time").alias("changed_at")
    return [_relative_path(spark, folder, F.col("_metadata.file_path")), changed_at]


def _extract_file_name() -> Column:
    return F.regexp_replace("location", "^[^/]*/", "")


def _extract_file_id() -> Column:
    return F.regexp_extract(_extract_file_name(), _ID_PREFIX, 1).try_cast("bigint")


def _read_contents(spark: SparkSession, folder: str, paths: Sequence[str]) -> DataFrame:
    """Return ``location``, ``changed_at``, ``content`` and ``digest`` per file or file part."""
    files_df = _files(spark, paths)
    metadata_cols = _file_metadata_columns(spark, folder)
    total_bytes = estimate_size_in_bytes(files_df)
    file_size = F.col("_metadata.file_size")
    is_large = file_size > WHOLE_FILE_BYTES
    content = F.col("content").cast(TEXT)
    buckets = _bucket_by_size(
        files_df.filter(~is_large).select(file_size.alias("size")), total_bytes
    )
    contents_df = union_all(
        files_df.filter(file_size.between(min_size, max_size))
        .select(*metadata_cols, content)
        .coalesce(num_partitions)
        for min_size, max_size, num_partitions in buckets
    )
    contents_df = contents_df.withColumn("digest", F.lit(None).cast(TEXT))
    if total_bytes > WHOLE_FILE_BYTES and not files_df.filter(is_large).isEmpty():
        block_start = F.col("_metadata.file_block_start").alias("block")
        line_id = F.monotonically_increasing_id().alias("line")
        lines_df = (
            _files(spark, paths, "text")
            .filter(is_large)
            .select(*metadata_cols, block_start, line_id, "value")
        )
        contents_df = contents_df.union(_split_on_record_boundaries(stage(lines_df)))
    return contents_df


def _bucket_by_size(sizes: DataFrame, total_bytes: int) -> list[tuple[int, int, int]]:
    """Bucket files by size and return ``(min_size, max_size, num_partitions)`` for each bucket.

    Spark estimates the cost of opening a file at several megabytes, which creates far too many
    partitions for small files. It also sorts files by size, so a single coalesce over all files
    would put the largest ones in the same partition.
    """
    num_partitions = max(
        sizes.sparkSession.sparkContext.defaultParallelism,
        total_bytes // WHOLE_FILE_BYTES,
    )
    buckets = []
    if total_bytes > WHOLE_FILE_BYTES:
        grouped = sizes.coalesce(num_partitions).groupBy(
            F.floor(F.log(SIZE_BUCKET_RATIO, F.col("size") + 1))
        )
        buckets = grouped.agg(
            F.min("size"), F.max("size"), F.sum("size"), F.count("*")
        ).collect()
    total_files = sum(file_count for *_, file_count in buckets)
    return [
        (
            min_size,
            max_size,
            math.ceil(
                num_partitions
                * max(bucket_bytes / total_bytes, file_count / total_files)
            ),
        )
        for _, min_size, max_size, bucket_bytes, file_count in buckets
    ] or [(0, WHOLE_FILE_BYTES, num_partitions)]


def _split_on_record_boundaries(lines_df: DataFrame) -> DataFrame:
    """Group the lines of large files into parts, each with the header and only complete records."""
    lines_df = lines_df.withColumn("stretch", F.expr(f"line div {LINES_PER_PART}"))
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "line", "value")))
    parts_df = stage(
        Lookup.of(_find_split_points(lines_df))
        .join_to(lines_df, ["location", "block", "stretch"])
        .withColumn("part", F.col("cuts") - flag(F.col("line") < F.col("cut")))
        .groupBy("location", "changed_at", "part")
        .agg(
            F.concat_ws("\n", sorted_lines["value"], F.lit("")).alias("content"),
            checksum("value").alias("checksum"),
        )
    )
    header_candidates_df = parts_df.withColumn(
        "header", exports.extract_header(F.col("content"))
    )
    file_metadata_df = header_candidates_df.groupBy("location").agg(
        F.min(F.when(F.col("header").isNotNull(), F.struct("part", "header"))).alias(
            "first"
        ),
        F.sum("checksum").cast(TEXT).alias("digest"),
    )
    header = F.when(F.col("part") > F.col("first.part"), F.col("first.header"))
    joined_df = Lookup.of(file_metadata_df).join_to(parts_df, ["location"])
    return joined_df.select(
        "location", "changed_at", F.concat_ws("\n", header, "content"), "digest"
    )


def _find_split_points(lines_df: DataFrame) -> DataFrame:
    """Find the first record boundary in each chunk of lines (``stretch``).

    ``cut`` is the chunk's first line that starts a record, and ``cuts`` is the running count of
    split points in the file.

    A file is read by many tasks, and none knows whether its lines start inside a quoted field.
    Each line's quote-state transition is therefore computed for both start states, using the
    parser's own grammar. Transitions are composed per chunk, and a window over the file's few
    chunks then resolves the actual start state of each.
    """
    value = F.col("value")
    transition = F.struct(
        "line",
        exports.ends_inside_quotes(value, starts_inside=False).alias("from_outside"),
        exports.ends_inside_quotes(value, starts_inside=True).alias("from_inside"),
    )
    transitions_df = lines_df.withColumn(
        "move", F.when(value.contains('"'), transition)
    )
    changes_state = F.col("move.from_outside") | ~F.col("move.from_inside")
    chunks_df = transitions_df.groupBy("location", "block", "stretch").agg(
        F.sort_array(F.collect_list(F.when(changes_state, F.col("move")))).alias(
            "moves"
        ),
        F.min("line").alias("first_line"),
        F.min(F.when(~F.col("move.from_inside"), F.col("line") + 1)).alias(
            "after_closing"
        ),
        F.bool_or(exports.closes_quotes(value)).alias("closes"),
    )

    def chunk_ends_inside_quotes(starts_inside: bool) -> Column:
        def apply_transition(in_quotes: Column, step: Column) -> Column:
            return F.when(in_quotes, step["from_inside"]).otherwise(
                step["from_outside"]
            )

        return F.aggregate("moves", F.lit(starts_inside), apply_transition)

    # A chunk either preserves the quote state, toggles it, or resets it to a fixed value.
    running_window = Window.partitionBy("location").orderBy("block", "stretch")
    reverse_window = Window.partitionBy("location").orderBy(
        F.desc("block"), F.desc("stretch")
    )
    from_outside = chunk_ends_inside_quotes(False)
    from_inside = chunk_ends_inside_quotes(True)
    toggle_parity = (
        F.count_if(from_outside & ~from_inside).over(running_window) % 2 == 1
    )
    reset_state = F.when(from_outside == from_inside, from_outside != F.col("swapped"))
    last_reset_state = F.ifnull(
        F.last(reset_state, ignorenulls=True).over(running_window), F.lit(False)
    )
    # A quote that is never closed is treated as a literal character.
    starts_inside = F.lag("ends_inside").over(running_window) & F.bool_or(
        "closes"
    ).over(reverse_window)
    split_point = F.when(starts_inside, F.col("after_closing")).otherwise(
        F.col("first_line")
    )
    return (
        chunks_df.withColumn("swapped", toggle_parity)
        .withColumn("ends_inside", last_reset_state != F.col("swapped"))
        .select("location", "block", "stretch", split_point.alias("cut"))
        .withColumn("cuts", F.count("cut").over(running_window))
    )
