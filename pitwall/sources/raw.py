"""The raw layer: every delivery of every dataset, typed as the ingest reads it.

A raw store is a folder holding one Parquet table per dataset (``circuits``,
``races``, ...), each row tagged with the ``file_date`` of the delivery that
sent it.  Jobs read one delivery with a ``file_date`` predicate, which Spark
pushes into the Parquet scan.  Where deliveries stay as the raw files they
arrived in, :class:`DeliveryFiles` takes the folder's place in every job.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.datasets import DATASETS
from pitwall.sources import files


@dataclass(frozen=True)
class DeliveryFiles:
    """Deliveries as raw CSV and JSON files, in one folder per date below ``root``."""

    root: str


def raw_path(raw_dir: str, name: str) -> str:
    return f"{raw_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """All deliveries of one dataset with its declared schema (no inference)."""
    if isinstance(raw_dir, DeliveryFiles):
        return files.read_all_batches(spark, raw_dir.root, name)
    spec = DATASETS[name]
    return spark.read.schema(spec.raw_table_schema).parquet(raw_path(raw_dir, name))


def read_delivery(spark: SparkSession, raw_dir: str, name: str, file_date: str) -> DataFrame:
    """One delivery of one dataset; nothing of other deliveries is read."""
    if isinstance(raw_dir, DeliveryFiles):
        return files.read_dated_batch(spark, raw_dir.root, name, file_date)
    return read_raw(spark, raw_dir, name).where(F.col("file_date") == F.lit(file_date))


def latest_snapshot(df: DataFrame) -> DataFrame:
    """Rows of the latest delivery of a snapshot dataset.

    The latest date is a one-row aggregate joined back, so no date is
    collected to the driver and the plan stays one query.
    """
    latest = df.agg(F.max("file_date").alias("_latest"))
    return (df.join(F.broadcast(latest), F.col("file_date") == F.col("_latest"), "left_semi"))


def delivery_dates(spark: SparkSession, raw_dir: str, names=None) -> list[str]:
    """Distinct delivery dates across datasets, ascending.

    One value per delivery comes back to the driver, never rows: the dates
    decide the order in which the incremental jobs run.
    """
    if isinstance(raw_dir, DeliveryFiles):
        return files.batch_dates(spark, raw_dir.root)
    names = names or list(DATASETS)
    dates = reduce(DataFrame.union,
                   [read_raw(spark, raw_dir, n).select("file_date").distinct() for n in names])
    return sorted(r.file_date for r in dates.distinct().collect() if r.file_date is not None)


def raw_tables(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    return {n: read_raw(spark, raw_dir, n) for n in DATASETS}
