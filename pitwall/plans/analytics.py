"""Race analytics over the processed tables.

Every function takes processed DataFrames (as the ingest jobs store them, or
as :mod:`pitwall.plans.current` computes them) and returns a DataFrame.
Windows are keyed by race first (race and driver, race and lap), so they
share the race partitioning of the facts.  Anything keyed by a group that
can hold a large share of all rows (a circuit, a driver's career, a
season) is aggregated with a map-side partial step, never buffered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import lap_time_ms, position_score
from pitwall.operators.sweep import SWEEP_SCHEMA, rank_rounds


def _one_or_null(cond, value) -> F.Column:
    """``value`` of the single row matching ``cond``; NULL when none or several match."""
    return F.when(F.count_if(cond) == 1, F.max(F.when(cond, value)))


def race_summary(results: DataFrame, races: DataFrame, lap_times: DataFrame) -> DataFrame:
    """Winner, pole sitter, fastest lap, starters and classified finishers per race."""
    per_race = results.groupBy("race_id").agg(
        _one_or_null(F.col("position") == 1, F.col("driver_id")).alias("winner_id"),
        _one_or_null(F.col("grid") == 1, F.col("driver_id")).alias("pole_id"),
        F.count(F.lit(1)).alias("starters"),
        F.count("position").alias("classified"))
    w = Window.partitionBy("race_id")
    best = (lap_times.where(F.col("milliseconds").isNotNull())
            .withColumn("_best", F.min("milliseconds").over(w))
            .where(F.col("milliseconds") == F.col("_best"))
            .groupBy("race_id").agg(
                F.min("milliseconds").alias("fastest_ms"),
                F.when(F.countDistinct("driver_id") == 1, F.max("driver_id")).alias("fastest_id")))
    return (races.select("race_id", "race_year", "round").join(per_race, "race_id")
            .join(best, "race_id", "left")
            .select("race_id", "race_year", "round", "winner_id", "pole_id", "starters",
                    "classified", "fastest_ms", "fastest_id"))


def lap_position_changes(lap_times: DataFrame) -> DataFrame:
    """Places gained and lost from lap to lap, per car and race.

    A lap is compared with the car's previous lap number only when both
    rows exist and both positions are known.
    """
    w = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    prev_lap = F.lag("lap").over(w)
    prev_pos = F.lag("position").over(w)
    steps = lap_times.select(
        "race_id", "driver_id", "lap", "position",
        F.when((prev_lap == F.col("lap") - 1) & prev_pos.isNotNull()
               & F.col("position").isNotNull(), prev_pos - F.col("position")).alias("delta"))
    return steps.groupBy("race_id", "driver_id").agg(
        F.coalesce(F.sum(F.when(F.col("delta") > 0, F.col("delta"))), F.lit(0))
        .cast("bigint").alias("gained"),
        F.coalesce(F.sum(F.when(F.col("delta") < 0, -F.col("delta"))), F.lit(0))
        .cast("bigint").alias("lost"),
        (F.min_by("position", "lap") - F.max_by("position", "lap")).cast("int").alias("net"),
        F.count("delta").alias("compared"))


def driver_career_summary(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Career totals per driver over all stored results."""
    r = results.join(races.select("race_id", "race_year"), "race_id", "left")
    agg = r.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("starts"),
        F.count_if(F.col("position") == 1).alias("wins"),
        F.count_if(F.col("position") <= 3).alias("podiums"),
        F.count_if(F.col("grid") == 1).alias("poles"),
        F.sum("points").cast("double").alias("points"),
        F.min("race_year").alias("first_season"),
        F.max("race_year").alias("last_season"))
    names = drivers.select("driver_id", F.col("name").alias("driver_name"))
    return agg.join(names, "driver_id", "left").select(
        "driver_id", "driver_name", "starts", "wins", "podiums", "poles", "points",
        "first_season", "last_season")


def constructor_season_summary(results: DataFrame, races: DataFrame,
                               constructors: DataFrame) -> DataFrame:
    """Entries, distinct drivers, wins, podiums and points per team and season."""
    r = results.join(races.select("race_id", "race_year"), "race_id")
    agg = r.groupBy("constructor_id", "race_year").agg(
        F.count(F.lit(1)).alias("entries"),
        F.countDistinct("driver_id").alias("drivers"),
        F.count_if(F.col("position") == 1).alias("wins"),
        F.count_if(F.col("position") <= 3).alias("podiums"),
        F.sum("points").cast("double").alias("points"))
    names = constructors.select("constructor_id", F.col("name").alias("team_name"))
    return agg.join(names, "constructor_id", "left").select(
        "constructor_id", "race_year", "team_name", "entries", "drivers", "wins", "podiums",
        "points")


def fastest_lap_per_race(lap_times: DataFrame) -> DataFrame:
    """Every lap equal to its race's fastest lap (ties give several rows)."""
    w = Window.partitionBy("race_id")
    return (lap_times.where(F.col("milliseconds").isNotNull())
            .withColumn("best_ms", F.min("milliseconds").over(w))
            .where(F.col("milliseconds") == F.col("best_ms"))
            .select("race_id", "driver_id", "lap", "best_ms", "time"))


def lap_time_stats(lap_times: DataFrame) -> DataFrame:
    """Lap count, best, mean, spread and clean mean of lap times per car and race.

    The clean mean leaves out lap 1 and laps slower than 107% of the
    car's best (pit and neutralised laps); the cut is compared in integer
    arithmetic, so it is exact.
    """
    w = Window.partitionBy("race_id", "driver_id")
    ms = F.col("milliseconds")
    best = F.min(ms).over(w)
    clean = F.when((F.col("lap") != 1) & (ms.cast("bigint") * 100 <= best.cast("bigint") * 107),
                   ms)
    laps = lap_times.select("race_id", "driver_id", "lap", "milliseconds",
                            clean.alias("_clean"))
    return laps.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("laps"),
        F.min("milliseconds").alias("best_ms"),
        F.avg("milliseconds").alias("mean_ms"),
        F.stddev_samp("milliseconds").alias("stddev_ms"),
        F.avg("_clean").alias("clean_mean_ms"))


def pit_stop_summary(pit_stops: DataFrame) -> DataFrame:
    """Stops, total and fastest stationary time, and the laps stopped on, per car and race."""
    return pit_stops.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("stops"),
        F.sum("milliseconds").cast("bigint").alias("total_ms"),
        F.min("milliseconds").alias("fastest_ms"),
        F.transform(F.array_sort(F.collect_list(F.struct("stop", "lap"))),
                    lambda s: s.getField("lap")).alias("stop_laps"))


def grid_to_finish_gain(results: DataFrame, races: DataFrame) -> DataFrame:
    """Places gained from grid to finish per driver and season, over classified finishes."""
    r = (results.where(F.col("position").isNotNull() & (F.col("grid") >= 1))
         .join(races.select("race_id", "race_year"), "race_id")
         .withColumn("gain", F.col("grid") - F.col("position")))
    return r.groupBy("driver_id", "race_year").agg(
        F.count(F.lit(1)).alias("finishes"),
        F.sum("gain").cast("bigint").alias("total_gain"),
        F.avg("gain").alias("avg_gain"),
        F.max("gain").cast("int").alias("best_gain"))


# Rounds of a season ranked together by one task of the standings sweep.
ROUNDS_PER_BLOCK = 32


def standings_progression(results: DataFrame, races: DataFrame,
                          rounds_per_block: int = ROUNDS_PER_BLOCK) -> DataFrame:
    """Cumulative points, wins and championship rank of each driver after each of their rounds.

    The standings after round r include every driver who has raced by r.
    Each driver's running totals are a window over that driver's rounds of
    the season.  Ranks come from a sweep over blocks of rounds: a block's
    group receives the standing each earlier driver carries into it plus the
    block's own updates, so the rows copied per season are drivers times
    blocks, not drivers times rounds, and no group holds more than one
    block's results and one standing per driver.
    """
    r = results.join(races.select("race_id", "race_year", "round"), "race_id")
    # A race without a round number has no place in the season's order: its rows get no figures.
    per_round = r.where(F.col("round").isNotNull()).groupBy("race_year", "driver_id", "round").agg(
        F.sum("points").alias("pts"), F.count_if(F.col("position") == 1).alias("w"))
    wd = (Window.partitionBy("race_year", "driver_id").orderBy("round")
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    events = per_round.select(
        "race_year", "driver_id", "round",
        F.sum("pts").over(wd).cast("double").alias("cum_points"),
        F.sum("w").over(wd).cast("bigint").alias("cum_wins"),
        F.floor(F.col("round") / rounds_per_block).cast("int").alias("block"))
    # Standing at the end of each block a driver raced in, carried forward to later blocks.
    wb = Window.partitionBy("race_year", "driver_id", "block").orderBy(F.col("round").desc())
    block_end = (events.withColumn("_n", F.row_number().over(wb)).where(F.col("_n") == 1)
                 .select("race_year", "driver_id", "block",
                         F.struct("cum_points", "cum_wins").alias("s")))
    first = events.groupBy("race_year", "driver_id").agg(F.min("block").alias("first_block"))
    blocks = events.select("race_year", "block").distinct()
    wc = (Window.partitionBy("race_year", "driver_id").orderBy("block")
          .rowsBetween(Window.unboundedPreceding, -1))
    carried = (first.join(blocks, "race_year").where(F.col("block") > F.col("first_block"))
               .unionByName(first.select("race_year", "driver_id",
                                         F.col("first_block").alias("block"), "first_block"))
               .join(block_end, ["race_year", "driver_id", "block"], "left")
               .withColumn("c", F.last("s", ignorenulls=True).over(wc))
               .where(F.col("c").isNotNull())
               .select("race_year", "block", "driver_id", F.lit(0).alias("kind"),
                       F.lit(-1).alias("round"), F.col("c.cum_points").alias("cum_points"),
                       F.col("c.cum_wins").alias("cum_wins")))
    updates = events.select("race_year", "block", "driver_id", F.lit(1).alias("kind"), "round",
                            "cum_points", "cum_wins")
    ranked = carried.unionByName(updates).groupBy("race_year", "block").applyInPandas(
        rank_rounds, SWEEP_SCHEMA)
    return r.select("race_id", "driver_id", "race_year", "round").join(
        ranked, ["race_year", "driver_id", "round"], "left").select(
        "race_id", "driver_id", "race_year", "round", "cum_points", "cum_wins", "rank_after")


def teammate_head_to_head(results: DataFrame, races: DataFrame) -> DataFrame:
    """Races where each of two teammates finished ahead, per team, season and pair.

    A driver's best classified order counts when they hold two results in
    one race.  Pairs come from a self-join on (race, team), whose groups
    are the cars one team entered in one race.
    """
    best = (results.groupBy("race_id", "constructor_id", "driver_id")
            .agg(F.min(F.struct(F.col("position_order").isNull(), "position_order",
                                F.col("position").isNull(), "position")).alias("b"))
            .select("race_id", "constructor_id", "driver_id",
                    F.col("b.position_order").alias("po"), F.col("b.position").alias("pos")))
    a = best.alias("a")
    b = best.alias("b")
    pairs = a.join(b, (F.col("a.race_id") == F.col("b.race_id"))
                   & (F.col("a.constructor_id") == F.col("b.constructor_id"))
                   & (F.col("a.driver_id") < F.col("b.driver_id")))
    pairs = pairs.select(F.col("a.race_id").alias("race_id"),
                         F.col("a.constructor_id").alias("constructor_id"),
                         F.col("a.driver_id").alias("driver_a"),
                         F.col("b.driver_id").alias("driver_b"),
                         (F.col("a.po") < F.col("b.po")).alias("a_ahead"),
                         (F.col("b.po") < F.col("a.po")).alias("b_ahead"),
                         (F.col("a.pos").isNotNull() & F.col("b.pos").isNotNull())
                         .alias("both"))
    return (pairs.join(races.select("race_id", "race_year"), "race_id")
            .groupBy("constructor_id", "race_year", "driver_a", "driver_b").agg(
                F.count(F.lit(1)).alias("races"),
                F.count_if("a_ahead").alias("a_ahead"),
                F.count_if("b_ahead").alias("b_ahead"),
                F.count_if("both").alias("both_classified")))


def circuit_lap_records(lap_times: DataFrame, races: DataFrame, circuits: DataFrame) -> DataFrame:
    """The all-time fastest lap of each circuit (ties give several rows).

    The record per circuit is a partial-then-final aggregate, so a circuit
    with a large share of all laps is never gathered in one task; the laps
    matching a record are then found with an equi-join on (circuit, time).
    """
    laps = (lap_times.where(F.col("milliseconds").isNotNull())
            .join(races.select("race_id", "race_year", "circuit_id"), "race_id"))
    records = laps.groupBy("circuit_id").agg(F.min("milliseconds").alias("record_ms"))
    hits = laps.join(records, laps["circuit_id"].eqNullSafe(records["circuit_id"])
                     & (laps["milliseconds"] == records["record_ms"])).drop(records["circuit_id"])
    names = circuits.select("circuit_id", F.col("name").alias("circuit_name"))
    return hits.join(names, "circuit_id", "left").select(
        "circuit_id", "circuit_name", "record_ms", "race_id", "race_year", "driver_id", "lap")


def gap_to_leader(lap_times: DataFrame) -> DataFrame:
    """Each car's elapsed time, gap to the leader and running rank at the end of every lap."""
    wc = (Window.partitionBy("race_id", "driver_id").orderBy("lap")
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    elapsed = lap_times.select(
        "race_id", "driver_id", "lap",
        F.sum(F.coalesce(F.col("milliseconds").cast("bigint"), F.lit(0))).over(wc)
        .alias("elapsed_ms"))
    wl = Window.partitionBy("race_id", "lap")
    return elapsed.select(
        "race_id", "driver_id", "lap", "elapsed_ms",
        (F.col("elapsed_ms") - F.min("elapsed_ms").over(wl)).alias("gap_ms"),
        F.rank().over(wl.orderBy("elapsed_ms")).alias("lap_rank"))


def qualifying_best_times(qualifying: DataFrame) -> DataFrame:
    """Session times in milliseconds, the best of them and how many were valid."""
    q = qualifying.select("qualify_id", "race_id", "driver_id",
                          lap_time_ms(F.col("q1")).alias("q1_ms"),
                          lap_time_ms(F.col("q2")).alias("q2_ms"),
                          lap_time_ms(F.col("q3")).alias("q3_ms"))
    valid = [F.col(c).isNotNull().cast("int") for c in ("q1_ms", "q2_ms", "q3_ms")]
    return q.select("*", F.least("q1_ms", "q2_ms", "q3_ms").alias("best_ms"),
                    (valid[0] + valid[1] + valid[2]).alias("sessions"))


def approx_lap_time_quantiles(lap_times: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile lap time per race, with exact lap counts.

    ``percentile_approx`` keeps a bounded sketch per race whose rank error
    is at most laps / accuracy.
    """
    laps = lap_times.where(F.col("milliseconds").isNotNull())
    q = F.percentile_approx("milliseconds", [0.5, 0.9], accuracy)
    return laps.groupBy("race_id").agg(F.count(F.lit(1)).alias("laps"), q.alias("_q")).select(
        "race_id", "laps", F.col("_q")[0].cast("int").alias("p50_ms"),
        F.col("_q")[1].cast("int").alias("p90_ms"))


def approx_season_participation(results: DataFrame, races: DataFrame, sketch_bits: int = 15) -> DataFrame:
    """Approximate distinct drivers and teams per season, exact entries.

    The sketches stay small for seasons with few drivers; 15 bits keep the error near half a percent.
    """
    distinct = lambda c: F.hll_sketch_estimate(F.hll_sketch_agg(c, F.lit(sketch_bits)))
    r = results.join(races.select("race_id", "race_year"), "race_id")
    return r.groupBy("race_year").agg(
        distinct("driver_id").alias("drivers"), distinct("constructor_id").alias("teams"),
        F.count(F.lit(1)).alias("entries"))


def heavy_hitter_drivers_by_laps(lap_times: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Drivers holding at least ``min_share`` of all lap rows, with their row counts.

    One aggregation pass: per-driver counts are pre-summed in every task
    before the shuffle (so the driver with a tenth of the rows costs one
    row per task), and the total is a one-value subquery over the same
    scan.  Counts are exact, which is within any approximation bound.
    """
    total = lap_times.agg(F.count(F.lit(1))).scalar()
    counts = lap_times.groupBy("driver_id").agg(F.count(F.lit(1)).alias("est_rows"))
    return (counts.withColumn("share", F.col("est_rows") / total)
            .where(F.col("share") >= min_share)
            .select("driver_id", "est_rows", "share"))


# Pit stops of a minute or longer are red-flag stoppages rather than service stops.
RED_FLAG_MS = 60000


def season_points_scale(results: DataFrame, races: DataFrame) -> DataFrame:
    """The points each finishing position earned in each season, as the results show it.

    Per (season, classified position): finishes, the most common points
    value (the lower one on a tie) and the range seen; the scored table's
    uniform 10-to-1 scale replaces these era scales.
    """
    r = (results.where(F.col("position").isNotNull() & F.col("points").isNotNull())
         .join(races.select("race_id", "race_year"), "race_id"))
    per_value = r.groupBy("race_year", "position", "points").agg(F.count(F.lit(1)).alias("n"))
    pick = F.min_by(F.col("points"), F.struct((-F.col("n")).alias("m"), F.col("points")))
    return per_value.groupBy("race_year", "position").agg(
        F.sum("n").alias("finishes"),
        pick.cast("double").alias("usual_points"),
        F.min("points").cast("double").alias("min_points"),
        F.max("points").cast("double").alias("max_points"))


def pit_stop_extremes(pit_stops: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """Per team and season: stops, red-flag stops, and the fastest service stop and its driver.

    A stop's team is that of the car's result in the race (the lowest
    result id when a driver holds two); stops without a result are skipped.
    """
    car = (results.groupBy("race_id", "driver_id")
           .agg(F.min_by("constructor_id", "result_id").alias("constructor_id")))
    stops = (pit_stops.join(car, ["race_id", "driver_id"])
             .join(races.select("race_id", "race_year"), "race_id"))
    service = F.col("milliseconds") < RED_FLAG_MS
    per_team = stops.groupBy("constructor_id", "race_year").agg(
        F.count(F.lit(1)).alias("stops"),
        F.count_if(F.col("milliseconds") >= RED_FLAG_MS).alias("red_flag_stops"),
        F.min(F.when(service, F.col("milliseconds"))).alias("fastest_ms"))
    fastest = (stops.join(per_team.select("constructor_id", "race_year", "fastest_ms"),
                          ["constructor_id", "race_year"])
               .where(F.col("milliseconds") == F.col("fastest_ms"))
               .groupBy("constructor_id", "race_year")
               .agg(F.when(F.countDistinct("driver_id") == 1, F.max("driver_id"))
                    .alias("fastest_driver_id")))
    return per_team.join(fastest, ["constructor_id", "race_year"], "left").select(
        "constructor_id", "race_year", "stops", "red_flag_stops", "fastest_ms",
        "fastest_driver_id")


def champions_under_other_scales(results: DataFrame, races: DataFrame) -> DataFrame:
    """Champions of every season under every season's points scale.

    A season's scale gives each position the points most often stored for it, the highest of equally
    frequent ones; other positions give nothing.  Scale 0 is the uniform ten-to-one scale.  Drivers
    level on points and wins share a title.  ``changed`` tells whether the season's own scale crowns
    somebody else.

    Results are first counted per driver, season and position, so each scale adds a row per such
    count, however many races a season has.  The scales' years, one per season, are listed up front.
    """
    counted = (results.where(F.col("position").isNotNull()).join(races.select("race_id", "race_year"), "race_id")
               .groupBy("race_year", "driver_id", "position", "points").agg(F.count(F.lit(1)).alias("n")))
    usual = (counted.where(F.col("points").isNotNull()).groupBy("race_year", "position", "points")
             .agg(F.sum("n").alias("n")).groupBy(F.col("race_year").alias("scale_year"), "position")
             .agg(F.max_by(F.col("points").cast("double"), F.struct("n", "points")).alias("worth")))
    years = [r.race_year for r in counted.select("race_year").distinct().collect()]
    finishes = counted.groupBy("race_year", "driver_id", "position").agg(F.sum("n").alias("n"))
    scored = finishes.withColumn("scale_year", F.explode(F.array(*map(F.lit, [0, *years])))).join(
        usual, ["scale_year", "position"], "left")
    uniform = F.greatest(position_score(F.col("position")), F.lit(0)).cast("double")
    worth = F.when(F.col("scale_year") == 0, uniform).otherwise(F.coalesce("worth", F.lit(0.0)))
    totals = scored.groupBy("race_year", "scale_year", "driver_id").agg(
        F.sum(F.col("n") * worth).alias("total_points"),
        F.coalesce(F.sum(F.when(F.col("position") == 1, F.col("n"))), F.lit(0)).alias("wins"))
    best = Window.partitionBy("race_year", "scale_year").orderBy(F.desc("total_points"), F.desc("wins"))
    champions = totals.withColumn("place", F.rank().over(best)).where(F.col("place") == 1).drop("place")
    own = Window.partitionBy("race_year", "driver_id")
    return champions.withColumn("changed", F.count_if(F.col("scale_year") == F.col("race_year")).over(own) == 0)
