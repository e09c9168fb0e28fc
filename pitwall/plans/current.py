"""The processed layer's state after every delivery, computed in one pass.

Applying fact deliveries in date order with keyed upserts leaves, for each
key, the row of the latest delivery that sent it (after each delivery's own
deduplication).  Snapshot dimensions leave the latest delivery.  The
functions here compute exactly that state straight from the raw tables, with
one shuffle per fact: rows are hash-partitioned by race, and every later
window or aggregate keyed by race (race and driver, race and lap, ...)
reuses that partitioning instead of shuffling again.

The incremental jobs in :mod:`pitwall.plans.ingest` write the same rows;
the analytics read this state so that a report never has to replay history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.datasets import DATASETS, shape
from pitwall.functions.columns import run_time
from pitwall.operators.dedupe import dedupe_by_key, dedupe_results_delivery
from pitwall.sources.raw import latest_snapshot

DEFAULT_SOURCE = "deliveries"


def _shape(name: str, raw: DataFrame, data_source: str, now) -> DataFrame:
    return shape(name, raw, F.lit(data_source), run_time(now))


def by_race(raw: DataFrame) -> DataFrame:
    """Hash-partitions raw fact rows by race, the key every fact window shares."""
    return raw.repartition("raceId")


def results(raw: DataFrame, data_source: str = DEFAULT_SOURCE, now=None) -> DataFrame:
    """Processed results: per delivery the lowest resultId per race and driver,
    then per (result_id, race_id) the latest delivery's row."""
    per_delivery = dedupe_results_delivery(by_race(raw))
    latest = dedupe_by_key(per_delivery, ["resultId", "raceId"],
                           [F.col("file_date").desc_nulls_last()], tiebreak=False)
    return _shape("results", latest, data_source, now)


def _latest_fact(name: str, raw: DataFrame, data_source: str, now) -> DataFrame:
    keys = {"pit_stops": ["raceId", "driverId", "stop"],
            "lap_times": ["raceId", "driverId", "lap"],
            "qualifying": ["qualifyId", "raceId"]}[name]
    latest = dedupe_by_key(by_race(raw), keys, [F.col("file_date").desc_nulls_last()],
                           tiebreak=False)
    return _shape(name, latest, data_source, now)


def lap_times(raw: DataFrame, data_source: str = DEFAULT_SOURCE, now=None) -> DataFrame:
    """Processed lap_times: the latest delivery's row per (race, driver, lap)."""
    return _latest_fact("lap_times", raw, data_source, now)


def pit_stops(raw: DataFrame, data_source: str = DEFAULT_SOURCE, now=None) -> DataFrame:
    """Processed pit_stops: the latest delivery's row per (race, driver, stop)."""
    return _latest_fact("pit_stops", raw, data_source, now)


def qualifying(raw: DataFrame, data_source: str = DEFAULT_SOURCE, now=None) -> DataFrame:
    """Processed qualifying: the latest delivery's row per (qualify entry, race)."""
    return _latest_fact("qualifying", raw, data_source, now)


def dimension(name: str, raw: DataFrame, data_source: str = DEFAULT_SOURCE,
              now=None) -> DataFrame:
    """A processed dimension: the latest delivery's snapshot."""
    if DATASETS[name].kind != "dimension":
        raise ValueError(f"{name} is not a snapshot dataset")
    return _shape(name, latest_snapshot(raw), data_source, now)


def processed(name: str, raw: DataFrame, data_source: str = DEFAULT_SOURCE,
              now: Column | None = None) -> DataFrame:
    """The processed table ``name`` after every delivery in ``raw``."""
    if DATASETS[name].kind == "dimension":
        return dimension(name, raw, data_source, now)
    return {"results": results, "lap_times": lap_times, "pit_stops": pit_stops,
            "qualifying": qualifying}[name](raw, data_source, now)


def _delivery_dims(raw: dict, data_source: str, now) -> dict:
    """Every delivery's processed dimension snapshots, keyed by id and ``file_date``."""
    return {n: _shape(n, raw[n], data_source, now)
            for n in ("circuits", "races", "drivers", "constructors")}


def delivered_results(raw_results: DataFrame, data_source: str = DEFAULT_SOURCE,
                      now=None) -> DataFrame:
    """Each delivery's results as that delivery's load stored them (deduplicated per delivery)."""
    return _shape("results", dedupe_results_delivery(by_race(raw_results)), data_source, now)


def race_results_by_delivery(raw: dict, data_source: str = DEFAULT_SOURCE,
                             now=None) -> DataFrame:
    """Each delivery's denormalised rows, joined to that delivery's own snapshots."""
    dims = _delivery_dims(raw, data_source, now)
    res = delivered_results(raw["results"], data_source, now)
    r = dims["races"]
    c = dims["circuits"]
    rc = (r.join(c.select("circuit_id", "file_date", F.col("location").alias("circuit_location")),
                 ["circuit_id", "file_date"])
          .select("race_id", "file_date", "race_year", F.col("name").alias("race_name"),
                  F.col("race_timestamp").alias("race_date"), "circuit_location"))
    d = dims["drivers"].select("driver_id", "file_date", F.col("name").alias("driver_name"),
                               F.col("number").alias("driver_number"),
                               F.col("nationality").alias("driver_nationality"))
    t = dims["constructors"].select("constructor_id", "file_date", F.col("name").alias("team"))
    star = (res.join(rc, ["race_id", "file_date"]).join(d, ["driver_id", "file_date"])
            .join(t, ["constructor_id", "file_date"]))
    return star.select(
        "race_id", "race_year", "race_name", "race_date", "circuit_location", "driver_name",
        "driver_number", "driver_nationality", "team", "grid", F.col("time").alias("race_time"),
        "fastest_lap", "points", "position", "file_date", run_time(now).alias("created_date"))


def race_results_state(raw: dict, data_source: str = DEFAULT_SOURCE, now=None) -> DataFrame:
    """race_results after every delivery: for each (race, driver name), the rows of the
    latest delivery that sent that pair.  An unknown name replaces nothing, so all its rows stay."""
    rows = race_results_by_delivery(raw, data_source, now)
    w = Window.partitionBy("race_id", "driver_name",
                           F.when(F.col("driver_name").isNull(), F.col("file_date")))
    return (rows.withColumn("_last", F.max("file_date").over(w))
            .where(F.col("file_date") == F.col("_last")).drop("_last"))


def scored_state(raw: dict, data_source: str = DEFAULT_SOURCE, now=None,
                 cutoff: int = 10) -> DataFrame:
    """calculated_race_results after every delivery, merged column by column.

    Per (driver, race): season, team and name from the first delivery that
    scored it; position and points from the latest; ``updated_date`` set
    when more than one delivery scored it.
    """
    dims = _delivery_dims(raw, data_source, now)
    res = delivered_results(raw["results"], data_source, now).where(F.col("position") <= cutoff)
    top = (res.join(dims["drivers"].select("driver_id", "file_date",
                                           F.col("name").alias("driver_name")),
                    ["driver_id", "file_date"])
           .join(dims["constructors"].select("constructor_id", "file_date",
                                             F.col("name").alias("team_name")),
                 ["constructor_id", "file_date"])
           .join(dims["races"].select("race_id", "file_date", "race_year"),
                 ["race_id", "file_date"]))
    now_col = run_time(now)
    first = F.struct("race_year", "team_name", "driver_name")
    last = F.struct("position", F.col("points").cast("int").alias("points"),
                    (F.lit(cutoff + 1) - F.col("position")).cast("int").alias("calculated_points"))
    agg = top.groupBy("driver_id", "race_id").agg(
        F.min_by(first, "file_date").alias("f"), F.max_by(last, "file_date").alias("l"),
        F.countDistinct("file_date").alias("n"))
    return agg.select(
        F.col("f.race_year").alias("race_year"), F.col("f.team_name").alias("team_name"),
        "driver_id", F.col("f.driver_name").alias("driver_name"), "race_id",
        F.col("l.position").alias("position"), F.col("l.points").alias("points"),
        F.col("l.calculated_points").alias("calculated_points"),
        now_col.alias("created_date"),
        F.when(F.col("n") >= 2, now_col).otherwise(F.lit(None).cast("timestamp"))
        .alias("updated_date"))
