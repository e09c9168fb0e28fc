"""All-time dominance reports on the scored table (calculated_race_results).

Figures are computed on ``calculated_points`` (the same 10-to-1 scale in
every era).  ``total_races`` counts scored top-ten finishes, not starts, and
for teams every car counts.  Minimums apply after grouping; ranks are taken
after the minimum, over the aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import relational as R
from pitwall.sources import catalog

DRIVER_MIN_RACES = 50
TEAM_MIN_RACES = 100


def dominant(scored: DataFrame, key: str, min_races: int) -> DataFrame:
    """Count, total and mean score per ``key``, for groups with at least ``min_races`` rows."""
    agg = R.group_count_sum_avg(scored, [key], "calculated_points")
    return R.sort_desc(R.having_min_count(agg, "total_races", min_races), "avg_points")


def dominant_drivers(scored: DataFrame, min_races: int = DRIVER_MIN_RACES) -> DataFrame:
    """All-time driver table by name, best mean score first."""
    return dominant(scored, "driver_name", min_races)


def dominant_drivers_period(scored: DataFrame, first: int = 2011, last: int = 2020,
                            min_races: int = DRIVER_MIN_RACES) -> DataFrame:
    """The driver table over seasons ``first..last``; the minimum applies inside the range."""
    return dominant_drivers(scored.where(F.col("race_year").between(first, last)), min_races)


def dominant_teams(scored: DataFrame, min_races: int = TEAM_MIN_RACES) -> DataFrame:
    """All-time team table by the team name stored when each row was first scored."""
    return dominant(scored, "team_name", min_races)


def ranked_drivers(scored: DataFrame, min_races: int = DRIVER_MIN_RACES) -> DataFrame:
    """Dominant drivers plus ``driver_rank`` by mean score (ties share, next skips)."""
    agg = R.having_min_count(R.group_count_sum_avg(scored, ["driver_name"], "calculated_points"),
                             "total_races", min_races)
    return R.sort_desc(R.rank_by_average(agg, "driver_rank"), "avg_points")


def ranked_teams(scored: DataFrame, min_races: int = TEAM_MIN_RACES) -> DataFrame:
    """Dominant teams plus ``team_rank`` by mean score."""
    agg = R.having_min_count(R.group_count_sum_avg(scored, ["team_name"], "calculated_points"),
                             "total_races", min_races)
    return R.sort_desc(R.rank_by_average(agg, "team_rank"), "avg_points")


def trend(scored: DataFrame, ranked: DataFrame, key: str, rank_col: str, n: int) -> DataFrame:
    """Per-season figures for the members ranked ``n`` or better (ties at the cut included)."""
    members = R.top_n_with_ties(ranked, rank_col, n).select(key)
    rows = R.semi_join_members(scored, members, key)
    agg = R.group_count_sum_avg(rows, ["race_year", key], "calculated_points")
    return R.sort_multi(agg, [("race_year", True), ("avg_points", False)])


def top_driver_trend(scored: DataFrame, n: int = 10,
                     min_races: int = DRIVER_MIN_RACES) -> DataFrame:
    """Season-by-season figures for the all-time top ``n`` drivers; no per-season minimum."""
    return trend(scored, ranked_drivers(scored, min_races), "driver_name", "driver_rank", n)


def top_team_trend(scored: DataFrame, n: int = 5, min_races: int = TEAM_MIN_RACES) -> DataFrame:
    """Season-by-season figures for the all-time top ``n`` teams."""
    return trend(scored, ranked_teams(scored, min_races), "team_name", "team_rank", n)


def _ranked_view_sql(scored_table: str, key: str, rank_col: str, min_races: int) -> str:
    return (f"SELECT {key}, count(1) AS total_races, "
            f"CAST(sum(calculated_points) AS BIGINT) AS total_points, "
            f"avg(calculated_points) AS avg_points, "
            f"rank() OVER (ORDER BY avg(calculated_points) DESC) AS {rank_col} "
            f"FROM {catalog.quote(scored_table)} GROUP BY {key} "
            f"HAVING count(1) >= {int(min_races)}")


def publish_ranked_drivers(spark: SparkSession, scored_table: str, view: str,
                           min_races: int = DRIVER_MIN_RACES) -> DataFrame:
    """Publishes the ranked driver table as a persistent view over the scored table."""
    catalog.persistent_view(spark, view, _ranked_view_sql(scored_table, "driver_name",
                                                          "driver_rank", min_races))
    return spark.table(view)


def publish_ranked_teams(spark: SparkSession, scored_table: str, view: str,
                         min_races: int = TEAM_MIN_RACES) -> DataFrame:
    """Publishes the ranked team table as a persistent view over the scored table."""
    catalog.persistent_view(spark, view, _ranked_view_sql(scored_table, "team_name",
                                                          "team_rank", min_races))
    return spark.table(view)
