"""Intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitwall.session import new_run_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """The same rows, written once below ``spark.checkpoint.dir`` and read back.

    Later steps neither compute them again nor depend on executors that may be lost.
    """
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
