"""Data checks on deliveries and on the processed layer.

Row rules are column expressions evaluated in one pass; a row that breaks
several rules yields one output row per rule (``explode`` of the rule
names).  Checks that compare rows (conflicting repeats, corrections, changes
between snapshots) are windows or joins on the row's own key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import UNKNOWN, format_lap_time, valid_time_of_day
from pitwall.operators import relational as R
from pitwall.operators.dedupe import dedupe_results_delivery


def _rules(named: dict) -> F.Column:
    """Array of the names of the rules that hold (NULL counts as not holding)."""
    return F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                              for name, cond in named.items()]),
                    lambda x: x.isNotNull())


DIGITS = r"^[0-9]+\z"


def result_rules() -> dict:
    """Consistency rules for one delivered results row, by name."""
    c = F.col
    has_time = c("time").startswith("+") | c("time").contains(":")
    digits = F.coalesce(c("positionText").rlike(DIGITS), F.lit(False))
    return {
        "null_id": c("resultId").isNull() | c("raceId").isNull() | c("driverId").isNull()
        | c("constructorId").isNull(),
        "position_mismatch": c("position").isNotNull()
        & ~c("position").eqNullSafe(c("positionOrder")),
        "text_mismatch": digits & (c("position").isNull()
                                   | (c("positionText") != c("position").cast("string"))),
        "bad_points": c("points").isNull() | (c("points") < 0)
        | (c("points") * 2 != F.floor(c("points") * 2)),
        "negative_count": (c("grid") < 0) | (c("laps") < 0),
        "time_without_ms": has_time & c("milliseconds").isNull(),
    }


def validate_results(raw_results: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits delivered results rows into (quarantine, passed).

    The quarantine has one row per (source row, broken rule) with the
    row's ids, delivery date and rule; passed rows go on unchanged.
    """
    flagged = raw_results.withColumn("_rules", _rules(result_rules()))
    quarantine = flagged.select(F.col("resultId").alias("result_id"),
                                F.col("raceId").alias("race_id"), "file_date",
                                F.explode("_rules").alias("rule"))
    passed = flagged.where(F.size("_rules") == 0).drop("_rules")
    return quarantine, passed


def orphan_results(results: DataFrame, races: DataFrame, circuits: DataFrame,
                   drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Stored results that the denormalised mart drops, with the dimension they lack."""
    race = races.select("race_id", "circuit_id", F.lit(True).alias("_race"))
    circ = circuits.select("circuit_id", F.lit(True).alias("_circuit"))
    drv = drivers.select("driver_id", F.lit(True).alias("_driver"))
    con = constructors.select("constructor_id", F.lit(True).alias("_constructor"))
    r = (results.select("result_id", "race_id", "driver_id", "constructor_id")
         .join(race, "race_id", "left")
         .join(circ, "circuit_id", "left")
         .join(drv, "driver_id", "left")
         .join(con, "constructor_id", "left"))
    missing = _rules({
        "race": F.col("_race").isNull(),
        "circuit": F.col("_race").isNotNull() & F.col("_circuit").isNull(),
        "driver": F.col("_driver").isNull(),
        "constructor": F.col("_constructor").isNull(),
    })
    return r.select("result_id", "race_id", F.explode(missing).alias("missing"))


def validate_lap_times(raw_laps: DataFrame) -> DataFrame:
    """Problems per (race, driver, lap, delivery, rule), with the number of offending rows."""
    key = ["raceId", "driverId", "lap", "file_date"]
    row = F.struct(*[F.col(c) for c in raw_laps.columns])
    w = Window.partitionBy(*key)
    c = F.col
    expected = format_lap_time(c("milliseconds"))
    flagged = raw_laps.withColumn("_rules", _rules({
        "bad_ms": c("milliseconds").isNull() | (c("milliseconds") <= 0),
        "bad_lap": c("lap").isNull() | (c("lap") < 1),
        "bad_position": c("position").isNull() | (c("position") < 1),
        "text_mismatch": ~F.coalesce(c("time") == expected, F.lit(False)),
        "conflict": ~F.min(row).over(w).eqNullSafe(F.max(row).over(w)),
    }))
    return (flagged.select(*key, F.explode("_rules").alias("rule"))
            .groupBy(*key, "rule").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
                    "lap", "file_date", "rule", "rows"))


def unparsable_race_times(raw_races: DataFrame) -> DataFrame:
    """Calendar rows whose start time is neither ``\\N`` nor a valid HH:mm:ss time."""
    t = F.col("time")
    bad = ~F.coalesce(t == F.lit(UNKNOWN), F.lit(False)) & ~valid_time_of_day(t)
    return raw_races.where(bad).select(F.col("raceId").alias("race_id"), "file_date", "time")


def namesake_collisions(drivers: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """Full names held by several drivers, with the races and seasons they shared."""
    named = drivers.where(F.col("name").isNotNull()).select(
        "driver_id", F.col("name").alias("driver_name"))
    shared = (named.groupBy("driver_name").agg(F.countDistinct("driver_id").alias("drivers"))
              .where(F.col("drivers") >= 2))
    members = named.join(shared.select("driver_name"), "driver_name")
    starts = results.select("race_id", "driver_id").join(members, "driver_id")
    races_shared = (starts.groupBy("driver_name", "race_id")
                    .agg(F.countDistinct("driver_id").alias("n")).where(F.col("n") >= 2)
                    .groupBy("driver_name").agg(F.count(F.lit(1)).alias("shared_races")))
    seasons_shared = (starts.join(races.select("race_id", "race_year"), "race_id")
                      .groupBy("driver_name", "race_year")
                      .agg(F.countDistinct("driver_id").alias("n")).where(F.col("n") >= 2)
                      .groupBy("driver_name").agg(F.count(F.lit(1)).alias("shared_seasons")))
    return (shared.join(races_shared, "driver_name", "left")
            .join(seasons_shared, "driver_name", "left")
            .select("driver_name", "drivers",
                    F.coalesce("shared_races", F.lit(0)).cast("bigint").alias("shared_races"),
                    F.coalesce("shared_seasons", F.lit(0)).cast("bigint")
                    .alias("shared_seasons")))


def result_corrections(raw_results: DataFrame) -> DataFrame:
    """Results sent by two or more deliveries: first and latest values, and whether they differ."""
    sends = dedupe_results_delivery(raw_results)
    compared = ["position", "positionText", "positionOrder", "points", "laps", "time",
                "milliseconds"]
    val = F.struct(*[F.col(c) for c in compared])
    agg = sends.groupBy("resultId").agg(
        F.countDistinct("file_date").alias("_sends"),
        F.min("file_date").alias("first_file_date"),
        F.max("file_date").alias("last_file_date"),
        F.min_by(val, "file_date").alias("_old"),
        F.max_by(val, "file_date").alias("_new"))
    return agg.where(F.col("_sends") >= 2).select(
        F.col("resultId").alias("result_id"), "first_file_date", "last_file_date",
        F.col("_old.position").alias("old_position"), F.col("_new.position").alias("new_position"),
        F.col("_old.positionOrder").alias("old_position_order"),
        F.col("_new.positionOrder").alias("new_position_order"),
        F.col("_old.points").cast("double").alias("old_points"),
        F.col("_new.points").cast("double").alias("new_points"),
        (~F.col("_old").eqNullSafe(F.col("_new"))).alias("changed"))


def late_fact_rows(raw_results: DataFrame, facts: dict) -> DataFrame:
    """Lap, pit and qualifying rows delivered after their race's first results delivery."""
    first = raw_results.groupBy("raceId").agg(F.min("file_date").alias("results_file_date"))
    parts = []
    for name, raw in facts.items():
        counted = raw.groupBy("raceId", "file_date").agg(F.count(F.lit(1)).alias("rows"))
        parts.append(counted.join(first, "raceId")
                     .where(F.col("file_date") > F.col("results_file_date"))
                     .select(F.lit(name).alias("table_name"), F.col("raceId").alias("race_id"),
                             "file_date", "results_file_date", "rows"))
    return reduce(DataFrame.unionByName, parts)


SNAPSHOT_COLUMNS = ("driverRef", "number", "code", "forename", "surname", "dob", "nationality")


def driver_snapshot_changes(raw_drivers: DataFrame) -> DataFrame:
    """Attribute changes of each driver between consecutive deliveries that both hold it.

    The delivery order is a window over the distinct delivery dates (one
    row per delivery); each snapshot is then joined to the previous one on
    the driver id, and changed columns are unpivoted.
    """
    flat = raw_drivers.select(
        "driverId", "file_date", "driverRef", "number", "code",
        F.col("name.forename").alias("forename"), F.col("name.surname").alias("surname"),
        "dob", "nationality")
    dates = flat.select("file_date").distinct()
    prev = dates.withColumn("prev_date", F.lag("file_date").over(Window.orderBy("file_date")))
    cur = flat.join(prev, "file_date")
    old = flat.select(F.col("driverId"), F.col("file_date").alias("prev_date"),
                      *[F.col(c).alias(f"old_{c}") for c in SNAPSHOT_COLUMNS])
    pairs = cur.join(old, ["driverId", "prev_date"])
    as_text = {c: (F.date_format(F.col(c), "yyyy-MM-dd") if c == "dob" else F.col(c).cast("string"))
               for c in SNAPSHOT_COLUMNS}
    old_text = {c: (F.date_format(F.col(f"old_{c}"), "yyyy-MM-dd") if c == "dob"
                    else F.col(f"old_{c}").cast("string")) for c in SNAPSHOT_COLUMNS}
    changes = F.array(*[F.struct(F.lit(c).alias("column_name"), old_text[c].alias("old_value"),
                                 as_text[c].alias("new_value"),
                                 (~F.col(c).eqNullSafe(F.col(f"old_{c}"))).alias("changed"))
                        for c in SNAPSHOT_COLUMNS])
    return (pairs.select(F.col("driverId").alias("driver_id"), "file_date",
                         F.explode(changes).alias("c"))
            .where(F.col("c.changed"))
            .select("driver_id", "file_date", "c.column_name", "c.old_value", "c.new_value"))


def partition_row_counts(results: DataFrame) -> DataFrame:
    """Stored rows per race, highest race id first."""
    return R.partition_row_counts(results, "race_id")


def duplicate_result_keys(results: DataFrame) -> DataFrame:
    """(race, driver) pairs held by more than one stored result."""
    return R.duplicate_keys(results, ["race_id", "driver_id"])


def season_champions(driver_standings: DataFrame, constructor_standings: DataFrame) -> DataFrame:
    """Rank-1 drivers and teams of each season (ties give several rows)."""
    d = driver_standings.where(F.col("rank") == 1).select(
        "race_year", F.lit("driver").alias("kind"), F.col("driver_name").alias("name"),
        "total_points", "wins")
    t = constructor_standings.where(F.col("rank") == 1).select(
        "race_year", F.lit("team").alias("kind"), F.col("team").alias("name"),
        "total_points", "wins")
    return d.unionByName(t)


def reconcile_race_tables(results: DataFrame, lap_times: DataFrame, pit_stops: DataFrame,
                          qualifying: DataFrame) -> DataFrame:
    """Contradictions between the four race tables: one row per car and broken rule.

    ``no_result``: the car has rows elsewhere but no result.  ``lap_count``: the result's laps differ
    from the recorded ones, in a race that has any.  ``race_time``: both agree on the laps, all are
    timed, and yet the result's time is not their sum.  ``late_stop``: the car stopped after its last
    lap.  Unknown figures break no rule.  Of several results of a car the lowest id counts.

    All four tables meet in one aggregation by car, which combines rows before the shuffle.
    """
    absent = {"result_id": "bigint", "result": "struct<laps:int,milliseconds:int>", "lap": "int", "lap_ms": "bigint",
              "stop": "int", "stop_lap": "int", "session": "int"}

    def rows(df: DataFrame, **present) -> DataFrame:
        return df.select("race_id", "driver_id", *[present.get(c, F.lit(None)).cast(t).alias(c)
                                                   for c, t in absent.items()])

    parts = [rows(results, result_id=F.col("result_id"), result=F.struct("laps", "milliseconds")),
             rows(lap_times, lap=F.lit(1), lap_ms=F.col("milliseconds")),
             rows(pit_stops, stop=F.lit(1), stop_lap=F.col("lap")), rows(qualifying, session=F.lit(1))]
    cars = reduce(DataFrame.unionByName, parts).groupBy("race_id", "driver_id").agg(
        F.min_by("result", "result_id").alias("result"), F.count("lap").alias("driven"),
        F.count("lap_ms").alias("timed"), F.sum("lap_ms").alias("total_ms"), F.max("stop_lap").alias("last_stop"),
        (F.count("lap") + F.count("stop") + F.count("session")).alias("elsewhere"))
    c, laps, ms = F.col, F.col("result.laps"), F.col("result.milliseconds")
    recorded = F.max("driven").over(Window.partitionBy("race_id")) > 0
    known = c("result").isNotNull()
    rules = {"no_result": (~known, F.lit(0), c("elsewhere")),
             "lap_count": (known & c("recorded") & (laps != c("driven")), laps, c("driven")),
             "race_time": (known & (laps > 0) & (laps == c("driven")) & (c("timed") == c("driven"))
                           & (ms != c("total_ms")), ms, c("total_ms")),
             "late_stop": (known & (c("last_stop") > laps), laps, c("last_stop"))}
    broken = F.filter(F.array(*[F.when(when, F.struct(F.lit(name).alias("rule"), expected.cast("bigint").alias("expected"),
                                                      found.cast("bigint").alias("found")))
                                for name, (when, expected, found) in rules.items()]), lambda r: r.isNotNull())
    return cars.withColumn("recorded", recorded).select("race_id", "driver_id", F.inline(broken))
