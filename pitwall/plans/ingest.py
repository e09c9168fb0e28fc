"""Loading deliveries into the processed layer.

Dimensions (circuits, races, constructors, drivers) arrive as full
snapshots and replace their table.  Facts (results, pit stops, lap times,
qualifying) accumulate: each delivery is deduplicated on its own and then
upserted by key, so a re-sent row replaces the stored one and nothing is
ever deleted.  Deliveries must be applied in date order; replaying an old
delivery later makes its values win again (a backfill).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.datasets import DATASETS, DIMENSIONS, FACTS, race_bucket, race_slice, shape
from pitwall.functions.columns import run_time
from pitwall.operators.dedupe import dedupe_by_key
from pitwall.operators.writes import (TableSpec, fail_on_conflicting_keys, overwrite_partitions,
                                      read_table, replace_table, table_exists, upsert_all)
from pitwall.plans.load_checks import record_load_checks
from pitwall.plans.warehouse import PROCESSED, Warehouse, run_concurrently
from pitwall.sources.raw import delivery_dates, read_delivery


def shape_delivery(name: str, delivery: DataFrame, data_source: str,
                   now: Column | None = None, with_bucket: bool = False) -> DataFrame:
    """A delivery's rows as processed rows, deduplicated as the dataset requires.

    Results keep the lowest ``resultId`` per race and driver.  The other
    facts drop verbatim repeats and fail the job on two different rows for
    one key.  Dimensions pass through.

    One shuffle and one sort, by race-id bucket and slice first, serve both
    this and a write partitioned by bucket, which needs the bucket column
    that ``with_bucket`` keeps.
    """
    spec = DATASETS[name]
    shaped = shape(name, delivery, F.lit(data_source), run_time(now))
    if spec.kind != "fact":
        return shaped
    cluster = ["race_bucket", "race_slice"]
    sliced = shaped.withColumns({"race_bucket": race_bucket(F.col("race_id")),
                                 "race_slice": race_slice(F.col("race_id"))}).repartition(*cluster)
    if name == "results":
        kept = dedupe_by_key(sliced, [*cluster, "file_date", "race_id", "driver_id"], ["result_id"],
                             tiebreak=False)
    else:
        compare = [c for c in spec.out_columns if c not in ("ingestion_date", "data_source")]
        kept = fail_on_conflicting_keys(
            sliced, list(spec.keys) + ["file_date"], compare,
            f"{name}: one delivery holds two different rows for one key {spec.keys}",
            cluster=[*cluster, "race_id"])
    return kept.select(*spec.out_columns, *["race_bucket"] * with_bucket)


def ingest_dataset(spark: SparkSession, wh: Warehouse, name: str, delivery: DataFrame,
                   data_source: str, now: Column | None = None) -> None:
    """Loads one delivery of one dataset: replace a dimension, upsert a fact."""
    shaped = shape_delivery(name, delivery, data_source, now, with_bucket=True)
    spec = wh.spec(name)
    if name in DIMENSIONS:
        replace_table(shaped, spec)
    elif not table_exists(spark, spec):
        # First load: the rows are already hash-partitioned and sorted by bucket.
        replace_table(shaped, spec, repartition=False)
    else:
        upsert_all(spark, shaped, spec, list(DATASETS[name].keys))
    wh.register(name)


def ingest_circuits(spark, wh, raw_dir, file_date, data_source, now=None):
    """Replaces processed circuits with one delivery's snapshot."""
    ingest_dataset(spark, wh, "circuits", read_delivery(spark, raw_dir, "circuits", file_date),
                   data_source, now)
    return wh.read("circuits")


def ingest_races(spark, wh, raw_dir, file_date, data_source, now=None):
    """Replaces processed races (partitioned by season) with one delivery's calendar."""
    ingest_dataset(spark, wh, "races", read_delivery(spark, raw_dir, "races", file_date),
                   data_source, now)
    return wh.read("races")


def ingest_constructors(spark, wh, raw_dir, file_date, data_source, now=None):
    """Replaces processed constructors with one delivery's snapshot."""
    ingest_dataset(spark, wh, "constructors",
                   read_delivery(spark, raw_dir, "constructors", file_date), data_source, now)
    return wh.read("constructors")


def ingest_drivers(spark, wh, raw_dir, file_date, data_source, now=None):
    """Replaces processed drivers with one delivery's snapshot, name flattened."""
    ingest_dataset(spark, wh, "drivers", read_delivery(spark, raw_dir, "drivers", file_date),
                   data_source, now)
    return wh.read("drivers")


def ingest_results(spark, wh, raw_dir, file_date, data_source, now=None) -> DataFrame:
    """Dedupes one results delivery by race and driver and upserts it by (result_id, race_id).

    Returns the report of the load, which is also kept: rows per race, and
    drivers that hold several results of it.
    """
    ingest_dataset(spark, wh, "results", read_delivery(spark, raw_dir, "results", file_date),
                   data_source, now)
    return record_load_checks(spark, wh, raw_dir, file_date, ("results",))


def ingest_pit_stops(spark, wh, raw_dir, file_date, data_source, now=None):
    """Upserts one pit-stop delivery by (race_id, driver_id, stop)."""
    ingest_dataset(spark, wh, "pit_stops", read_delivery(spark, raw_dir, "pit_stops", file_date),
                   data_source, now)
    return wh.read("pit_stops")


def ingest_lap_times(spark, wh, raw_dir, file_date, data_source, now=None):
    """Upserts one lap-time delivery by (race_id, driver_id, lap)."""
    ingest_dataset(spark, wh, "lap_times", read_delivery(spark, raw_dir, "lap_times", file_date),
                   data_source, now)
    return wh.read("lap_times")


def ingest_qualifying(spark, wh, raw_dir, file_date, data_source, now=None):
    """Upserts one qualifying delivery by (qualify_id, race_id)."""
    ingest_dataset(spark, wh, "qualifying",
                   read_delivery(spark, raw_dir, "qualifying", file_date), data_source, now)
    return wh.read("qualifying")


def reloaded_results_spec(wh: Warehouse) -> TableSpec:
    """The results table of the partition-reload path: one partition per race."""
    spec = wh.spec("results")
    return TableSpec(f"{wh.layer_path('processed')}/results_by_race", spec.columns, "race_id")


def reload_result_partitions(spark, wh, raw_dir, file_date, data_source, now=None) -> DataFrame:
    """Alternative results load: every race in the delivery is dropped and reloaded from it.

    The delivery is deduplicated as in :func:`ingest_results`.  Each race it
    names is a partition, and a dynamic partition overwrite replaces exactly
    those partitions with the delivery's rows, which is the drop of the
    delivery's races followed by the append.  Files of other races are
    never touched, and an empty delivery writes nothing.
    """
    spec = reloaded_results_spec(wh)
    shaped = shape_delivery("results", read_delivery(spark, raw_dir, "results", file_date),
                            data_source, now)
    if table_exists(spark, spec):
        overwrite_partitions(shaped, spec)
    else:
        replace_table(shaped, spec)
    return read_table(spark, spec)


def ingest_batch(spark: SparkSession, wh: Warehouse, raw_dir: str, file_date: str,
                 data_source: str, now: Column | None = None) -> DataFrame:
    """Loads all eight datasets of one delivery; reports rows delivered and stored per table.

    ``delivered`` counts the delivery's source rows, repeats included;
    ``stored`` counts the processed table's rows after the load.  The report
    is evaluated when collected and reads the tables as they are then.
    """
    now = run_time(now)
    wh.create_layers()
    run_concurrently([
        (lambda n=name: ingest_dataset(spark, wh, n, read_delivery(spark, raw_dir, n, file_date),
                                       data_source, now))
        for name in PROCESSED])
    record_load_checks(spark, wh, raw_dir, file_date, FACTS)
    parts = []
    for name in PROCESSED:
        delivered = (read_delivery(spark, raw_dir, name, file_date)
                     .agg(F.count(F.lit(1)).alias("n"))
                     .select(F.lit(name).alias("table_name"), F.col("n").alias("delivered"),
                             F.lit(None).cast("bigint").alias("stored")))
        stored = (wh.read(name).agg(F.count(F.lit(1)).alias("n"))
                  .select(F.lit(name).alias("table_name"),
                          F.lit(None).cast("bigint").alias("delivered"),
                          F.col("n").alias("stored")))
        parts += [delivered, stored]
    both = reduce(DataFrame.unionByName, parts)
    return both.groupBy("table_name").agg(F.max("delivered").alias("delivered"),
                                          F.max("stored").alias("stored"))


def stored_rows_by_delivery(wh: Warehouse, tables=PROCESSED) -> DataFrame:
    """Rows per (table, file_date) currently stored."""
    parts = [wh.read(t).groupBy("file_date").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(t).alias("table_name"), "file_date", "rows") for t in tables]
    return reduce(DataFrame.unionByName, parts)


def stored_row_counts(wh: Warehouse, tables) -> DataFrame:
    """Row count of each table."""
    parts = [wh.read(t).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(t).alias("table_name"), "rows") for t in tables]
    return reduce(DataFrame.unionByName, parts)


def load_all_deliveries(spark: SparkSession, wh: Warehouse, raw_dir: str, data_source: str,
                        now: Column | None = None) -> DataFrame:
    """Loads every delivery in date order from an empty processed layer.

    Returns stored rows per (table_name, file_date): dimensions report only
    the latest delivery, facts every delivery whose rows survived later
    upserts.
    """
    wh.create_layers()
    for d in delivery_dates(spark, raw_dir):
        ingest_batch(spark, wh, raw_dir, d, data_source, now)
    return stored_rows_by_delivery(wh)
