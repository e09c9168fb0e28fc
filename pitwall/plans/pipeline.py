"""The weekly run and its replays.

``process_delivery`` is what a trigger runs for one delivery date: load all
eight datasets, then refresh race_results before the standings and the
scored table.  Loads that no mart reads (pit stops, lap times, qualifying)
run alongside the marts instead of before them.  ``replay`` runs it for every delivery in date order, and
``rebuild_from_scratch`` does so after dropping both layers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.datasets import DATASETS
from pitwall.functions.columns import run_time
from pitwall.operators.writes import TableSpec, overwrite_partitions, read_table, table_exists
from pitwall.plans import marts
from pitwall.plans.ingest import ingest_dataset, stored_row_counts
from pitwall.plans.load_checks import (figures_spec, record_load_checks, record_table_figures)
from pitwall.plans.warehouse import ALL_TABLES, Warehouse, run_concurrently
from pitwall.sources.raw import DeliveryFiles, delivery_dates, read_delivery


# Processed tables the presentation marts read.
MART_INPUTS = ("circuits", "races", "constructors", "drivers", "results")


def merge_log_spec(wh: Warehouse) -> TableSpec:
    """Per-delivery sizes of the scoring change set and of the scored table."""
    return TableSpec(f"{wh.layer_path('presentation')}/scored_merge_log",
                     ("file_date", "change_rows", "table_rows"), "delivery",
                     lambda df: df["file_date"])


def log_scored_merge(wh: Warehouse, file_date: str, change: DataFrame) -> None:
    """Records the change-set size and the scored table's size right after a merge.

    Both counts run in one Spark job and are written as the delivery's
    partition of the log, so rerunning a delivery replaces its entry.
    """
    change_rows = change.agg(F.count(F.lit(1)).alias("n")).select(
        F.col("n").alias("change_rows"), F.lit(None).cast("bigint").alias("table_rows"))
    table_rows = wh.read("calculated_race_results").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(None).cast("bigint").alias("change_rows"), F.col("n").alias("table_rows"))
    row = (change_rows.unionByName(table_rows)
           .agg(F.max("change_rows").alias("change_rows"), F.max("table_rows").alias("table_rows"))
           .select(F.lit(file_date).alias("file_date"), "change_rows", "table_rows"))
    overwrite_partitions(row, merge_log_spec(wh))


def scored_merge_log(spark: SparkSession, wh: Warehouse) -> DataFrame:
    spec = merge_log_spec(wh)
    if not table_exists(spark, spec):
        return spark.createDataFrame([], "file_date string, change_rows bigint, table_rows bigint")
    return read_table(spark, spec)


def has_delivery(spark: SparkSession, raw_dir: str, file_date: str) -> bool:
    """True if any dataset holds rows for the date (one row is enough), or a folder of files is there."""
    if isinstance(raw_dir, DeliveryFiles):
        return file_date in delivery_dates(spark, raw_dir)
    probes = [read_delivery(spark, raw_dir, n, file_date).select("file_date").limit(1)
              for n in DATASETS]
    return len(reduce(DataFrame.union, probes).limit(1).collect()) > 0


def refresh_presentation(spark: SparkSession, wh: Warehouse, raw_dir: str, file_date: str,
                         now: Column) -> None:
    """race_results first, then both standings, then the scored table."""
    marts.refresh_race_results(spark, wh, raw_dir, file_date, now)

    seasons = marts.touched_seasons(spark, wh, raw_dir, file_date)

    def scored():
        change = marts.refresh_calculated_race_results(spark, wh, raw_dir, file_date, now)
        if raw_has_results(spark, raw_dir, file_date):
            log_scored_merge(wh, file_date, change)

    run_concurrently([lambda: marts.refresh_driver_standings(spark, wh, seasons),
                      lambda: marts.refresh_constructor_standings(spark, wh, seasons),
                      scored])


def raw_has_results(spark: SparkSession, raw_dir: str, file_date: str) -> bool:
    return len(read_delivery(spark, raw_dir, "results", file_date).limit(1).collect()) > 0


def process_delivery(spark: SparkSession, wh: Warehouse, raw_dir: str, file_date: str,
                     data_source: str, now=None) -> DataFrame:
    """Runs the weekly job for one delivery; returns each table's row count afterwards.

    Rows per race and season and repeated cars are kept in the history of load checks.  Fails before writing anything when the date has no delivery.
    """
    if not has_delivery(spark, raw_dir, file_date):
        raise ValueError(f"no delivery for {file_date}")
    now = run_time(now)
    wh.create_layers()

    def load(name):
        return lambda: ingest_dataset(spark, wh, name,
                                      read_delivery(spark, raw_dir, name, file_date),
                                      data_source, now)

    def marts_path():
        # The marts read only results and the four snapshots, so they start as
        # soon as those five are stored.
        run_concurrently([load(n) for n in MART_INPUTS])
        refresh_presentation(spark, wh, raw_dir, file_date, now)

    others = [n for n in DATASETS if n not in MART_INPUTS]
    run_concurrently([marts_path] + [load(n) for n in others])
    record_load_checks(spark, wh, raw_dir, file_date)
    return stored_row_counts(wh, ALL_TABLES)


def replay(spark: SparkSession, wh: Warehouse, raw_dir: str, data_source: str, now=None,
           dates=None) -> DataFrame | None:
    """Processes deliveries in ascending date order; returns the last run's table counts."""
    out = None
    for d in dates if dates is not None else delivery_dates(spark, raw_dir):
        out = process_delivery(spark, wh, raw_dir, d, data_source, now)
    return out


def run_with_figures(spark: SparkSession, wh: Warehouse, raw, data_source: str, now=None) -> DataFrame:
    """Processes every delivery in date order; returns rows and filled values per table after each run.

    ``raw`` may be :class:`DeliveryFiles`; each run then reads only the files of its own date.
    """
    for d in delivery_dates(spark, raw):
        process_delivery(spark, wh, raw, d, data_source, now)
        record_table_figures(spark, wh, d)
    return read_table(spark, figures_spec(wh))


def rebuild_from_scratch(spark: SparkSession, wh: Warehouse, raw_dir: str, data_source: str,
                         now=None) -> DataFrame:
    """Drops both layers, recreates them and replays every delivery in date order."""
    wh.reset()
    out = replay(spark, wh, raw_dir, data_source, now)
    return out if out is not None else stored_row_counts(wh, ALL_TABLES)


def replay_old_delivery(spark: SparkSession, wh: Warehouse, raw_dir: str, file_date: str,
                        data_source: str, now=None) -> DataFrame:
    """Loads an earlier results delivery again (a backfill): its values win for the keys it sent."""
    ingest_dataset(spark, wh, "results", read_delivery(spark, raw_dir, "results", file_date),
                   data_source, now)
    wh.register("results")
    return wh.read("results")
