"""Joins, aggregates, rankings and sorts used by the marts and reports.

Everything here is a built-in DataFrame operator.  Aggregates are
hash-aggregated with a map-side partial step, so a hot key (one driver, one
team) is pre-summed in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Joins -------------------------------------------------------------------

def join_race_circuit(races: DataFrame, circuits: DataFrame) -> DataFrame:
    """Inner join of races to their circuit, keeping five columns."""
    return (races.join(circuits.select("circuit_id", F.col("location").alias("circuit_location")),
                       "circuit_id")
            .select("race_id", "race_year", F.col("name").alias("race_name"),
                    F.col("race_timestamp").alias("race_date"), "circuit_location"))


def join_result_star(results: DataFrame, race_circuits: DataFrame, drivers: DataFrame,
                     constructors: DataFrame) -> DataFrame:
    """Results joined to race+circuit, driver and team; a result lacking any of them drops.

    The dimensions are snapshots of one delivery (races grow with the data
    but stay far smaller than results); Spark's size-based join selection
    broadcasts them while they fit and shuffles otherwise.
    """
    d = drivers.select("driver_id", F.col("name").alias("driver_name"),
                       F.col("number").alias("driver_number"),
                       F.col("nationality").alias("driver_nationality"))
    c = constructors.select("constructor_id", F.col("name").alias("team"))
    return results.join(race_circuits, "race_id").join(d, "driver_id").join(c, "constructor_id")


def join_result_entities(results: DataFrame, drivers: DataFrame, constructors: DataFrame,
                         races: DataFrame) -> DataFrame:
    """Results joined to driver, team and race, without circuits."""
    d = drivers.select("driver_id", F.col("name").alias("driver_name"))
    c = constructors.select("constructor_id", F.col("name").alias("team_name"))
    r = races.select("race_id", "race_year")
    return results.join(d, "driver_id").join(c, "constructor_id").join(r, "race_id")


def semi_join_members(df: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is among ``members`` (an uncorrelated IN subquery)."""
    return df.join(members.select(key), key, "left_semi")


# Aggregates --------------------------------------------------------------

def affected_seasons(race_results: DataFrame, file_date) -> DataFrame:
    """Distinct seasons among one delivery's race results."""
    return (race_results.where(F.col("file_date") == F.lit(file_date))
            .select("race_year").distinct())


def conditional_count(cond) -> F.Column:
    """Rows where ``cond`` holds, 0 if none."""
    return F.count_if(cond)


def group_count_sum_avg(df: DataFrame, keys, col: str) -> DataFrame:
    """Count, total and mean of ``col`` per group in one pass."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("total_races"),
                                 F.sum(col).cast("bigint").alias("total_points"),
                                 F.avg(col).alias("avg_points"))


def having_min_count(df: DataFrame, col: str, n: int) -> DataFrame:
    """Groups with at least ``n`` rows, applied after the aggregate."""
    return df.where(F.col(col) >= n)


def partition_row_counts(df: DataFrame, part: str) -> DataFrame:
    """Rows per partition value, highest value first."""
    return (df.groupBy(part).agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(F.col(part).desc_nulls_last()))


def duplicate_keys(df: DataFrame, keys) -> DataFrame:
    """Keys that occur more than once, with their counts."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))


# Rankings and sorts --------------------------------------------------------

def rank_within_season(df: DataFrame) -> DataFrame:
    """Rank by points, then wins, within a season; ties share a rank and leave a gap.

    The window partitions by season, so each task ranks whole seasons of
    already aggregated rows (one row per driver or team).
    """
    w = Window.partitionBy("race_year").orderBy(F.col("total_points").desc_nulls_last(),
                                                F.col("wins").desc_nulls_last())
    return df.withColumn("rank", F.rank().over(w))


def rank_by_average(df: DataFrame, alias: str) -> DataFrame:
    """Global rank by mean score, taken after the minimum-count filter.

    This window has no partition key, so it runs in one task; it only ever
    sees aggregated rows (one per kept driver or team).
    """
    w = Window.orderBy(F.col("avg_points").desc_nulls_last())
    return df.withColumn(alias, F.rank().over(w))


def sort_desc(df: DataFrame, col: str) -> DataFrame:
    return df.orderBy(F.col(col).desc_nulls_last())


def sort_multi(df: DataFrame, keys) -> DataFrame:
    """Sort by several ``(column, ascending)`` pairs."""
    return df.orderBy(*[F.col(c).asc_nulls_last() if asc else F.col(c).desc_nulls_last()
                        for c, asc in keys])


def top_n_with_ties(df: DataFrame, rank_col: str, n: int) -> DataFrame:
    """Rows ranked ``n`` or better; ties at the cut all stay."""
    return df.where(F.col(rank_col) <= n)
