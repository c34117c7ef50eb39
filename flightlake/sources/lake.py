"""Partitioned tables of the lake: scan one period, the newest, or all; replace periods.

Datasets live in Hive-style folders ``<root>/<key>=<period>/``. Filters on the
partition key are resolved to literals before the scan, so the reader only
lists and opens the files of the periods asked for (on a flat table the same
filter is pushed into the Parquet reader instead).
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


class EmptyPeriodError(ValueError):
    """A period that should hold data has none."""


def scan_all_partitions(spark: SparkSession, root: str, fmt: str = "parquet",
                        schema=None, **options) -> DataFrame:
    """Every row of a dataset, its partition keys taken from the folder names."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(root)


def scan_partition(df: DataFrame, key: str, period: int) -> DataFrame:
    """Rows filed under one period; fails naming the period when it has none."""
    rows = df.where(F.col(key) == F.lit(period))
    if rows.isEmpty():
        raise EmptyPeriodError(f"no rows filed under {key}={period}")
    return rows


def latest_period(df: DataFrame, key: str):
    """The largest value of the partition key (by key order, not by arrival)."""
    return df.select(F.max(key)).first()[0]


def scan_latest_partition(df: DataFrame, key: str) -> DataFrame:
    """All rows of the newest period; late files of older periods do not count."""
    newest = latest_period(df, key)
    if newest is None:
        raise EmptyPeriodError(f"dataset has no {key} partitions")
    return df.where(F.col(key) == F.lit(newest))


def newest_period(spark: SparkSession, root: str, key: str):
    """The largest partition key of a dataset in folders, from their names alone.

    A dataset that isn't partitioned by ``key`` has that column read instead.
    """
    # Without the content column this format lists the files and opens none.
    files = spark.read.format("binaryFile").load(root)
    return latest_period(files if key in files.columns else spark.read.parquet(root), key)


def existing_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table under ``path``, or None where nothing was written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def write_partitions(df: DataFrame, path: str, key: str, fmt: str = "parquet",
                     **options) -> int:
    """Replace the periods present in ``df``, leave every other period alone, and count the rows.

    Empty input is refused: with dynamic overwrite it would silently leave the
    old data in place, which hides a failed upstream step. Rows are counted
    while they are written, and rebalanced so that a period gets few files.
    """
    written = Observation()
    (df.hint("rebalance", key).observe(written, F.count(F.lit(1)).alias("rows"))
     .write.format(fmt).mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .options(**options)
     .partitionBy(key).save(path))
    if not written.get["rows"]:
        raise EmptyPeriodError(f"nothing to write to {path}")
    return written.get["rows"]


def relative_name(path_col, depth: int = 4):
    """The last ``depth`` segments of a file URI: its name inside the lake.

    Raw files live at ``<lake>/<zone>/<dataset>/<key>=<period>/<file>``, so four
    segments give the zone-relative name whatever the store's scheme.
    """
    pattern = r"((?:[^/]+/){%d}[^/]+)$" % (depth - 1)
    # File URIs are encoded, except that a plus sign is itself.
    return F.url_decode(F.replace(F.regexp_extract(path_col, pattern, 1), F.lit("+"), F.lit("%2B")))


def read_whole_files(spark: SparkSession, root: str, key: str) -> DataFrame:
    """One row per file under ``root``: its lake-relative name, period and text.

    Whole-file documents cannot be split, so the parallelism of everything
    downstream is the number of files.
    """
    raw = spark.read.text(root, wholetext=True)
    return raw.select(relative_name(F.col("_metadata.file_path")).alias("file_name"),
                      F.col(key).cast("int").alias(key), F.col("value").alias("content"))


def strip_scheme(path: str) -> str:
    return re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "", path)


CORRUPT_COLUMN = "_corrupt_record"


def read_delimited(spark: SparkSession, path: str, columns: list[str], sep: str = ";",
                   **options) -> DataFrame:
    """Delimited text with a header, every column a string, bad rows kept and flagged.

    The header line is skipped and columns are bound by the given names in
    order; a leading byte-order mark and CRLF line ends are handled by the
    reader. Rows with too few or too many fields keep their raw text in
    ``_corrupt_record`` instead of being silently padded or cut.
    """
    schema = ", ".join(f"`{c}` string" for c in columns) + f", {CORRUPT_COLUMN} string"
    reader = (spark.read.schema(schema)
              .option("header", "true").option("sep", sep)
              .option("quote", '"').option("escape", '"')
              .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
              .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
              .options(**options))
    return reader.csv(path)


def read_key_list(spark: SparkSession, path: str, column: str = "icao") -> DataFrame:
    """Distinct keys from one-column text files with a header line (such as a code snapshot)."""
    return (spark.read.schema(f"`{column}` string").option("header", "true").csv(path)
            .where(F.col(column).isNotNull()).distinct())
