"""Withdraws one delivery after later ones were processed.

Whatever the delivery sent is recomputed from the raw deliveries that remain: per key the latest of
them wins, as it would have if the withdrawn one had never come.  Only the partitions that hold its
races are rewritten, and in them only those races; their seasons' standings follow.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.datasets import DIMENSIONS, FACTS, first_race, race_bucket
from pitwall.functions.columns import run_time
from pitwall.operators.writes import clear_partitions, read_table, restore_partitions
from pitwall.plans import current, marts
from pitwall.plans.ingest import ingest_dataset
from pitwall.plans.load_checks import history_spec, processed_deliveries, record_load_checks
from pitwall.plans.pipeline import merge_log_spec
from pitwall.plans.warehouse import ALL_TABLES, BY_RACE, Warehouse, run_concurrently
from pitwall.sources.raw import read_delivery, read_raw

POINTS = {"results": "points", "race_results": "points", "calculated_race_results": "points",
          "driver_standings": "total_points", "constructor_standings": "total_points"}


def _seasons(race_results: DataFrame, races: DataFrame) -> set[int]:
    found = race_results.join(races, "race_id", "left_semi").select("race_year").distinct()
    return {r.race_year for r in found.collect()}


def withdraw_delivery(spark: SparkSession, wh: Warehouse, raw, file_date: str, data_source: str,
                      now=None) -> None:
    """Leaves all twelve tables as they would be had ``file_date`` never arrived.

    Rows only it sent vanish, rows it overwrote regain their earlier values, and later deliveries'
    values stay; run times are those of the withdrawal.  Deliveries withdrawn before stay withdrawn,
    and withdrawing one again changes nothing.  After a failure, run it again.
    """
    done, now = processed_deliveries(spark, wh), run_time(now)
    rest = [d for d in done if d != file_date]
    if file_date not in done:
        return
    if not rest:
        raise ValueError(f"{file_date} is the only delivery; rebuild the tables instead")

    def remaining(name: str, buckets: list[int]) -> DataFrame:
        """Rows of the other deliveries for races in the given partitions."""
        races = F.col("raceId")
        between = races.between(first_race(min(buckets)), first_race(max(buckets) + 1))
        return read_raw(spark, raw, name).where(F.col("file_date").isin(rest) & between
                                                & race_bucket(races).isin(buckets))

    def touched(name: str) -> tuple[DataFrame, list[int]]:
        """Races that the delivery sent rows for, and their partitions."""
        races = read_delivery(spark, raw, name, file_date).select(F.col("raceId").alias("race_id")).distinct()
        return races, [r[0] for r in races.select(race_bucket(F.col("race_id"))).distinct().collect()]

    def restore(table: str, rows: DataFrame, races: DataFrame, buckets: list[int]) -> None:
        spec = wh.spec(table)
        others = (read_table(spark, spec, with_partition=True).where(F.col(spec.partition).isin(buckets))
                  .join(races, "race_id", "left_anti").select(*spec.columns))
        again = rows.join(races, "race_id", "left_semi").select(*spec.columns)
        restore_partitions(others.unionByName(again), spec, buckets)
        wh.register(table)

    def restore_fact(name: str) -> None:
        races, buckets = touched(name)
        if buckets:
            restore(name, current.processed(name, remaining(name, buckets), data_source, now), races, buckets)

    def restore_marts() -> None:
        races, buckets = touched("results")
        if not buckets:
            return
        tables = {n: read_raw(spark, raw, n).where(F.col("file_date").isin(rest)) for n in DIMENSIONS}
        tables["results"] = remaining("results", buckets)
        # The marts' old rows tell the seasons that may lose rows, so standings come before the end.
        seasons = _seasons(wh.read("race_results"), races)
        states = {"race_results": current.race_results_state, "calculated_race_results": current.scored_state}
        run_concurrently([lambda t=t: restore(t, states[t](tables, data_source, now), races, buckets)
                          for t in BY_RACE])
        seasons = sorted(seasons | _seasons(wh.read("race_results"), races))
        rows = wh.read("race_results").where(F.col("race_year").isin(seasons))
        restore_partitions(marts.driver_standings_rows(rows), wh.spec("driver_standings"), seasons)
        restore_partitions(marts.constructor_standings_rows(rows), wh.spec("constructor_standings"), seasons)

    jobs = [restore_marts, *(lambda n=n: restore_fact(n) for n in FACTS)]
    if file_date == done[-1]:
        jobs += [lambda n=n: ingest_dataset(spark, wh, n, read_delivery(spark, raw, n, rest[-1]), data_source, now)
                 for n in DIMENSIONS]
    run_concurrently(jobs)
    clear_partitions(spark, merge_log_spec(wh), [file_date])
    record_load_checks(spark, wh, raw, rest[-1], everything=True)
    clear_partitions(spark, history_spec(wh), [file_date])


def held_by_delivery(wh: Warehouse) -> DataFrame:
    """Rows and points of every table by the delivery that sent them last.

    ``file_date`` is NULL for tables that do not keep it, and ``points`` for those without points.
    """
    parts = []
    for table in ALL_TABLES:
        rows = wh.read(table)
        sent = F.col("file_date") if "file_date" in rows.columns else F.lit(None).cast("string")
        points = F.sum(POINTS[table]) if table in POINTS else F.lit(None)
        parts.append(rows.groupBy(sent.alias("file_date"))
                     .agg(F.count(F.lit(1)).alias("rows"), points.cast("double").alias("points"))
                     .select(F.lit(table).alias("table_name"), "file_date", "rows", "points"))
    return reduce(DataFrame.unionByName, parts)
