"""Presentation marts refreshed per delivery.

* ``race_results``: the delivery's results denormalised with race, circuit,
  driver and team, upserted on (race_id, driver_name).
* ``driver_standings`` / ``constructor_standings``: every season the
  delivery touched is recomputed whole from race_results, because one new
  result can move every rank of its season; other seasons are not read.
* ``calculated_race_results``: the delivery's top-ten finishes scored on
  one 10-to-1 scale, merged column by column so a re-scored finish keeps
  its team, name and creation time.

Each refresh reads only what it needs: the delivery's rows are found
through the race-id buckets the delivery touched, and the standings read
only the touched seasons' rows, which file statistics let Spark find.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.datasets import race_bucket
from pitwall.functions.columns import position_score, run_time
from pitwall.operators import relational as R
from pitwall.operators.writes import cast_to_schema, read_table, upsert_all, upsert_columns
from pitwall.plans.warehouse import Warehouse
from pitwall.sources.raw import read_delivery


SCORED_TYPES = ("race_year int, team_name string, driver_id bigint, driver_name string, race_id bigint, "
                "position int, points int, calculated_points int, created_date timestamp, updated_date timestamp")


def _delivery_rows(spark: SparkSession, wh: Warehouse, table: str, raw_dir: str, file_date: str) -> DataFrame:
    """A stored table's rows that carry ``file_date``.

    Only the race-id buckets that the delivery sent rows for can hold such
    rows, so the scan is limited to them before the date filter applies.
    """
    touched = (read_delivery(spark, raw_dir, "results", file_date)
               .select(race_bucket(F.col("raceId")).alias("race_bucket")).distinct())
    stored = read_table(spark, wh.spec(table), with_partition=True)
    return (stored.join(F.broadcast(touched), "race_bucket", "left_semi")
            .where(F.col("file_date") == F.lit(file_date)).drop("race_bucket"))


def delivery_results(spark: SparkSession, wh: Warehouse, raw_dir: str, file_date: str) -> DataFrame:
    """Processed results rows that one delivery sent last."""
    return _delivery_rows(spark, wh, "results", raw_dir, file_date)


def touched_seasons(spark: SparkSession, wh: Warehouse, raw_dir: str, file_date: str) -> list[int]:
    """Seasons of one delivery's race_results rows; there are never more than years."""
    rows = _delivery_rows(spark, wh, "race_results", raw_dir, file_date)
    return [r.race_year for r in rows.select("race_year").distinct().collect()]


def upsert_race_results(spark: SparkSession, wh: Warehouse, rows: DataFrame) -> None:
    """Merges denormalised rows by (race_id, driver_name).

    An unknown name replaces nothing that another delivery sent; a rerun replaces its own rows.
    """
    upsert_all(spark, rows, wh.spec("race_results"), ["race_id", "driver_name"], null_safe=True,
               null_within="file_date")
    wh.register("race_results")


def race_results_rows(results: DataFrame, races: DataFrame, circuits: DataFrame,
                      drivers: DataFrame, constructors: DataFrame, file_date: Column,
                      now: Column) -> DataFrame:
    """Denormalised result rows; a result missing any dimension row is dropped."""
    star = R.join_result_star(results, R.join_race_circuit(races, circuits), drivers, constructors)
    return star.select(
        "race_id", "race_year", "race_name", "race_date", "circuit_location", "driver_name",
        "driver_number", "driver_nationality", "team", "grid",
        F.col("time").alias("race_time"), "fastest_lap", "points", "position",
        file_date.alias("file_date"), now.alias("created_date"))


def refresh_race_results(spark: SparkSession, wh: Warehouse, raw_dir: str, file_date: str,
                         now=None) -> DataFrame:
    """Upserts one delivery's denormalised results into race_results.

    The delivery's rows replace every stored row with the same (race_id,
    driver_name); all of them are kept, namesakes in one race included.
    Returns rows per race of the table afterwards.
    """
    now = run_time(now)
    rows = race_results_rows(delivery_results(spark, wh, raw_dir, file_date), wh.read("races"),
                             wh.read("circuits"), wh.read("drivers"), wh.read("constructors"),
                             F.lit(file_date), now)
    upsert_race_results(spark, wh, rows)
    return R.partition_row_counts(wh.read("race_results"), "race_id")


def driver_standings_rows(race_results: DataFrame) -> DataFrame:
    """Points, wins and rank per season and driver (name and nationality)."""
    agg = race_results.groupBy("race_year", "driver_name", "driver_nationality").agg(
        F.sum("points").cast("double").alias("total_points"),
        R.conditional_count(F.col("position") == 1).alias("wins"))
    return R.rank_within_season(agg)


def constructor_standings_rows(race_results: DataFrame) -> DataFrame:
    """Points, wins and rank per season and team, over every car of the team."""
    agg = race_results.groupBy("race_year", "team").agg(
        F.sum("points").cast("double").alias("total_points"),
        R.conditional_count(F.col("position") == 1).alias("wins"))
    return R.rank_within_season(agg)


def refresh_driver_standings(spark: SparkSession, wh: Warehouse, seasons: list[int]) -> None:
    """Recomputes the seasons a delivery touched and upserts them by (race_year, driver_name)."""
    rows = driver_standings_rows(wh.read("race_results").where(F.col("race_year").isin(seasons)))
    upsert_all(spark, rows, wh.spec("driver_standings"), ["race_year", "driver_name"],
               null_safe=True)
    wh.register("driver_standings")


def refresh_constructor_standings(spark: SparkSession, wh: Warehouse, seasons: list[int]) -> None:
    """Recomputes the seasons a delivery touched and upserts them by (race_year, team)."""
    rows = constructor_standings_rows(wh.read("race_results").where(F.col("race_year").isin(seasons)))
    upsert_all(spark, rows, wh.spec("constructor_standings"), ["race_year", "team"],
               null_safe=True)
    wh.register("constructor_standings")


def scoring_change_set(results: DataFrame, races: DataFrame, drivers: DataFrame,
                       constructors: DataFrame, cutoff: int = 10) -> DataFrame:
    """Top-``cutoff`` finishes scored ``cutoff + 1 - position``, with points as they were awarded."""
    top = results.where(F.col("position") <= cutoff)
    joined = R.join_result_entities(top, drivers, constructors, races)
    return joined.select(
        "race_year", "team_name", "driver_id", "driver_name", "race_id", "position", "points",
        position_score(F.col("position"), cutoff).alias("calculated_points"))


def refresh_calculated_race_results(spark: SparkSession, wh: Warehouse, raw_dir: str,
                                    file_date: str, now=None) -> DataFrame:
    """Merges one delivery's scored finishes into calculated_race_results, column by column.

    A match takes the new position, points and calculated points and gets
    ``updated_date``; its team, name, season and ``created_date`` stay.
    Nothing is deleted, so a finish corrected out of the top ten keeps its
    old score.  The table is created with declared types if missing, and these
    turn half points into whole ones.  Returns the change set (for its size).
    """
    now = run_time(now)
    types = wh.create_typed("calculated_race_results", SCORED_TYPES)
    change = scoring_change_set(delivery_results(spark, wh, raw_dir, file_date),
                                wh.read("races"), wh.read("drivers"), wh.read("constructors"))
    change = cast_to_schema(change, types)
    upsert_columns(spark, change, wh.spec("calculated_race_results"), ["driver_id", "race_id"],
                   ["position", "points", "calculated_points"], now)
    wh.register("calculated_race_results")
    return change
