"""What tasks share: intermediate tables in the session's folder, and broadcast objects."""

from __future__ import annotations

import pickle

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.session import scratch_dir


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and return the table read back.

    Used where a costly result feeds several steps, or to cut lineage in a loop: every
    executor can read the files, so a lost executor costs no recomputation.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, into: str) -> DataFrame:
    """``df`` with a number of its own for each row in the new column ``into``.

    Keys of a table may repeat or be null; these numbers never do. They are written with the
    rows, so that every later read sees the same ones.
    """
    return written(df.withColumn(into, F.monotonically_increasing_id()), "numbered")


class Shared:
    """An object broadcast to the Python workers, each of which loads it once and keeps it.

    It travels with its class, so workers need no import path to this package when the
    session ships the package by value.
    """

    def __init__(self, spark: SparkSession, value):
        self._sent = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    @property
    def value(self):
        held = self._sent.value
        if "loaded" not in held:
            held["loaded"] = pickle.loads(held.pop("pickled"))
        return held["loaded"]
