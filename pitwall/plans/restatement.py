"""Brings race results and standings in line with the current results and snapshots.

Merges never carry a renamed driver, a moved race or a corrected team into rows that earlier
deliveries wrote.  A restatement rebuilds the denormalised results from what the processed layer holds
now, reports every driver standing that changes, and replaces the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.columns import run_time
from pitwall.operators.dedupe import latest_per_key
from pitwall.operators.writes import replace_table
from pitwall.plans import marts
from pitwall.plans.warehouse import Warehouse

STANDING = ("race_year", "driver_name", "driver_nationality")
FIGURES = ("total_points", "wins", "rank")


def restated_race_results(wh: Warehouse, now=None) -> DataFrame:
    """Each car's latest stored result with the current race, circuit, driver and team."""
    results = latest_per_key(wh.read("results"), ["race_id", "driver_id"], tiebreak=True)
    return marts.race_results_rows(results, wh.read("races"), wh.read("circuits"), wh.read("drivers"),
                                   wh.read("constructors"), F.col("file_date"), run_time(now))


def standing_changes(stored: DataFrame, restated: DataFrame) -> DataFrame:
    """Standings that only one side has or that differ; NULL equals NULL."""
    old, new = stored.alias("old"), restated.alias("new")
    same = [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in STANDING]
    # The rank is never NULL, so it tells on which sides a key stands.
    key = [F.when(F.col("old.rank").isNotNull(), F.col(f"old.{k}")).otherwise(F.col(f"new.{k}")).alias(k)
           for k in STANDING]
    figures = [F.col(f"{side}.{f}").alias(f"{name}_{f.removeprefix('total_')}")
               for f in FIGURES for side, name in (("old", "stored"), ("new", "restated"))]
    equal = F.lit(True)
    for f in FIGURES:
        equal = equal & F.col(f"old.{f}").eqNullSafe(F.col(f"new.{f}"))
    return old.join(new, same, "full_outer").where(~equal).select(*key, *figures)


def restate(spark: SparkSession, wh: Warehouse, now=None) -> DataFrame:
    """Replaces race_results and both standings by their restated rows; returns the changed standings.

    The changes are written beside the tables before the standings are replaced.  After a failure,
    run it again; once it has finished, another run finds no changes.
    """
    replace_table(restated_race_results(wh, now), wh.spec("race_results"))
    wh.register("race_results")
    rows = wh.read("race_results")
    standings = marts.driver_standings_rows(rows)
    report = f"{wh.layer_path('presentation')}/standing_changes"
    standing_changes(wh.read("driver_standings"), standings).write.mode("overwrite").parquet(report)
    replace_table(standings, wh.spec("driver_standings"))
    replace_table(marts.constructor_standings_rows(rows), wh.spec("constructor_standings"))
    for table in ("driver_standings", "constructor_standings"):
        wh.register(table)
    return spark.read.parquet(report)
