"""Forecasts of a running season from its first half, learned from finished seasons.

A season is cut at half its races.  What a driver and the whole field did before the cut are the
features, what the driver scored after it is the label.  Points are taken as shares of what a race
awards in that season, so that seasons with different scales teach the same model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FEATURES = ["share", "recent_share", "entered", "recently_entered"]


def mid_season(results: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per driver and season with a result in the first half: features and the later points.

    ``calendar`` gives each race's season and date.  A season's races are those with a result, by
    date (unknown ones last) and id; its first half is rounded up.  Features see nothing of the second.
    """
    held = calendar.join(results.select("race_id").distinct(), "race_id", "left_semi")
    order = Window.partitionBy("race_year").orderBy(F.col("race_date").asc_nulls_last(), "race_id")
    held = held.select("race_id", "race_year", F.row_number().over(order).alias("place"),
                       F.count(F.lit(1)).over(Window.partitionBy("race_year")).alias("races"))
    points = F.coalesce(F.col("points").cast("double"), F.lit(0.0))
    by_race = (results.groupBy("race_id", "driver_id").agg(F.sum(points).alias("points"))
               .join(held, "race_id").withColumn("half", F.ceil(F.col("races") / 2)))
    early, recent = F.col("place") <= F.col("half"), F.col("place").between(F.col("half") / 2 + 1, F.col("half"))
    total = lambda when, what="points": F.coalesce(F.sum(F.when(when, F.col(what))), F.lit(0.0))
    drivers = by_race.groupBy("race_year", "driver_id", "races", "half").agg(
        total(early).alias("points_so_far"), total(~early).alias("later_points"), total(recent).alias("recent_points"),
        F.count_if(early).alias("entries"), F.count_if(recent).alias("recent_entries"))
    # What a race of this season awards, as far as its first half tells.
    season = drivers.groupBy("race_year").agg((F.sum("points_so_far") / F.max("half")).alias("awarded"))
    lately = F.greatest(F.col("half") - F.ceil(F.col("half") / 2), F.lit(1))
    part = lambda c, races: F.when(F.col("awarded") > 0, F.col(c) / races / F.col("awarded")).otherwise(0.0)
    return drivers.where(F.col("entries") > 0).join(season, "race_year").select(
        "*", (F.col("races") - F.col("half")).alias("left"), part("points_so_far", F.col("half")).alias("share"),
        part("recent_points", lately).alias("recent_share"), (F.col("entries") / F.col("half")).alias("entered"),
        (F.col("recent_entries") / lately).alias("recently_entered"))


def season_points_forecast(results: DataFrame, calendar: DataFrame, learn_until: int = 2010,
                           forecast_until: int = 2020) -> DataFrame:
    """Each driver's points over the whole season and their rank, as expected at half of it.

    Seasons up to ``learn_until`` train the model; later ones up to ``forecast_until`` are forecast.
    Without a finished season to learn from, drivers are expected to go on as they began.
    """
    rows = mid_season(results, calendar)
    known = rows.where((F.col("race_year") <= learn_until) & (F.col("left") > 0) & (F.col("awarded") > 0))
    known = known.withColumn("later_share", F.col("later_points") / F.col("left") / F.col("awarded"))
    asked = rows.where(F.col("race_year").between(learn_until + 1, forecast_until)).drop("later_points")
    if known.isEmpty():
        expected = asked.withColumn("prediction", F.col("share"))
    else:
        model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                                 LinearRegression(labelCol="later_share", regParam=1e-6)]).fit(known)
        expected = model.transform(asked)
    later = F.greatest(F.col("prediction"), F.lit(0.0)) * F.col("left") * F.col("awarded")
    rank = F.rank().over(Window.partitionBy("race_year").orderBy(F.desc("forecast_points")))
    return (expected.select("race_year", "driver_id", "points_so_far",
                            (F.col("points_so_far") + later).alias("forecast_points"))
            .withColumn("forecast_rank", rank))
