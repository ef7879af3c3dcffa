"""Helpers for paths, marker files and small JSON documents on any Hadoop-compatible file system."""

import json
import uuid
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession

from returnrisk.functions.counting import checksum


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def fingerprint_paths(spark: SparkSession, *paths: str) -> str:
    """Return a checksum that changes when a file under ``paths`` is added, removed or rewritten."""
    existing_paths = [path for path in paths if exists(spark, path)]
    files_df = spark.read.load(existing_paths, "binaryFile", recursiveFileLookup=True)
    return str(files_df.agg(checksum("path", "length", "modificationTime")).first()[0])


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to avoid one Py4J call per entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    return sorted(path.rpartition("/")[2] for path in listing.splitlines())


def create_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a unique subdirectory of ``parent``. Only the subdirectory is deleted on exit."""
    temp_dir = f"{parent}/returnrisk-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. Creation is atomic, so it can commit earlier writes."""
    fs, hadoop_path = _resolve(spark, path)
    fs.create(hadoop_path, False).close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting any existing one."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(bytearray(content))


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document, overwriting any existing one."""
    write_bytes(spark, path, json.dumps(document, indent=2).encode())


def read_json(spark: SparkSession, path: str) -> Any | None:
    """Read a small JSON document, or return ``None`` if it is missing or partially written."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        content = bytes(stream.readAllBytes())
    try:
        return json.loads(content)
    except json.JSONDecodeError:
        return None
