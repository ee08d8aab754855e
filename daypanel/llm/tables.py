"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, or one in the warehouse if none is set."""
    named = spark.conf.get("spark.checkpoint.dir", None)
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return (named or spark.sparkContext.getCheckpointDir() or f"{warehouse}/checkpoints").rstrip("/")


def saved(frame: DataFrame) -> DataFrame:
    """The frame written as Parquet and read again.

    Later steps then start from the files, also after the loss of an executor.  The
    files stay until the checkpoint folder is cleared.
    """
    path = f"{shared_folder(frame.sparkSession)}/steps/{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def sampled(frame: DataFrame, key: str, rows: int) -> DataFrame:
    """About `rows` rows, chosen by a hash of the key; all rows if there are no more."""
    part = min(1.0, rows / max(frame.count(), 1))
    return frame.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < part * (1 << 20))
