"""Race strategy: a car's laps between its pit stops, and how its pace holds over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CAR = ("race_id", "driver_id")


def stint_pace(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """One row per car and stint: first and last lap, laps, mean pace and how it fades lap by lap.

    The lap of a stop ends its stint, also where that lap itself was never recorded; stops with a
    NULL lap are ignored, and two stops on one lap count once.  Races without any recorded stop are
    left out, since their stops are unknown.  ``mean_ms`` and ``fade_ms`` (the slope of the
    least-squares line over lap numbers) leave out the stint's first lap, laps with a stop and laps
    without a time.

    Laps and stops meet in one shuffle by car; a car's laps in one race are few.
    """
    laps = (lap_times.join(pit_stops.select("race_id").distinct(), "race_id", "left_semi")
            .select(*CAR, "lap", "milliseconds", F.lit(True).alias("driven"), F.lit(0).alias("stopped")))
    stops = pit_stops.where(F.col("lap").isNotNull()).select(
        *CAR, "lap", F.lit(None).cast("int").alias("milliseconds"), F.lit(False).alias("driven"),
        F.lit(1).alias("stopped"))
    # One row per lap number: the lap's time, if it was driven, and whether the car stopped on it.
    by_lap = (laps.unionByName(stops).groupBy(*CAR, "lap")
              .agg(F.max("milliseconds").alias("milliseconds"), F.max("driven").alias("driven"),
                   F.max("stopped").alias("stopped")))
    earlier = Window.partitionBy(*CAR).orderBy("lap").rowsBetween(Window.unboundedPreceding, -1)
    stint = (F.coalesce(F.sum("stopped").over(earlier), F.lit(0)) + 1).cast("int")
    driven = by_lap.withColumn("stint", stint).where("driven")
    first = F.min("lap").over(Window.partitionBy(*CAR, "stint"))
    paced = driven.withColumn("pace", F.when((F.col("lap") > first) & (F.col("stopped") == 0), F.col("milliseconds")))
    return paced.groupBy(*CAR, "stint").agg(
        F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"), F.count(F.lit(1)).alias("laps"),
        F.avg("pace").alias("mean_ms"), F.regr_slope(F.col("pace"), F.col("lap")).alias("fade_ms"))
