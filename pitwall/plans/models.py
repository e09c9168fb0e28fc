"""Pre-race prediction models trained with Spark ML on past seasons.

Features use only what is known before the start: the grid slot, the same
driver's qualifying position in that race, the field size (finishing model
only) and the driver's and team's form in earlier seasons.  Form is built
from per-(driver, season) aggregates followed by a running window over the
entity's seasons, so no window ever holds more rows than an entity has
seasons, however many races one driver or team enters.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LAST_SEASON_TRAINED = 2020
SCORED_SEASON = 2021


def _prior_form(rows: DataFrame, entity: str, prefix: str) -> DataFrame:
    """Per (entity, season): podium rate and mean relative finish over all earlier seasons."""
    per_season = rows.groupBy(entity, "race_year").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("label_podium") == 1).alias("pod"),
        F.sum("rel_finish").alias("rel"))
    w = (Window.partitionBy(entity).orderBy("race_year")
         .rowsBetween(Window.unboundedPreceding, -1))
    n = F.sum("n").over(w)
    return per_season.select(
        entity, "race_year",
        F.coalesce(n, F.lit(0)).cast("double").alias(f"{prefix}_prior_starts"),
        F.coalesce(F.sum("pod").over(w) / n, F.lit(0.0)).alias(f"{prefix}_prior_podium_rate"),
        F.coalesce(F.sum("rel").over(w) / n, F.lit(0.5)).alias(f"{prefix}_prior_rel_finish"))


def pre_race_features(results: DataFrame, races: DataFrame, qualifying: DataFrame) -> DataFrame:
    """One row per stored result with a race: labels and pre-race features."""
    field = results.groupBy("race_id").agg(F.count(F.lit(1)).alias("field"))
    quali = qualifying.groupBy("race_id", "driver_id").agg(F.min("position").alias("quali_pos"))
    rows = (results.join(races.select("race_id", "race_year"), "race_id")
            .join(field, "race_id").join(quali, ["race_id", "driver_id"], "left")
            .withColumns({
                "label_podium": F.when(F.coalesce(F.col("position") <= 3, F.lit(False)), 1.0)
                .otherwise(0.0),
                "rel_finish": F.col("position_order") / F.col("field"),
                # A pit-lane start or a missing qualifying position counts as behind the field.
                "grid_or_last": F.when(F.col("grid") >= 1, F.col("grid"))
                .otherwise(F.col("field")).cast("double"),
                "grid_slot": F.when(F.col("grid") >= 1, F.col("grid"))
                .otherwise(F.col("field") + 1).cast("double"),
                "quali_slot": F.coalesce(F.col("quali_pos"), F.col("field") + 1).cast("double"),
                "has_quali": F.col("quali_pos").isNotNull().cast("double")}))
    driver = _prior_form(rows, "driver_id", "driver")
    team = _prior_form(rows, "constructor_id", "team")
    return (rows.join(driver, ["driver_id", "race_year"], "left")
            .join(team, ["constructor_id", "race_year"], "left"))


FORM = ["driver_prior_starts", "driver_prior_podium_rate", "driver_prior_rel_finish",
        "team_prior_starts", "team_prior_podium_rate", "team_prior_rel_finish"]


def podium_model(results: DataFrame, races: DataFrame, qualifying: DataFrame,
                 seed: int = 7) -> DataFrame:
    """Chance of a podium for every 2021 result, from a logistic model trained on <= 2020."""
    data = pre_race_features(results, races, qualifying)
    features = ["grid_slot", "quali_slot", "has_quali"] + FORM
    model = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol="label_podium", maxIter=100,
                           regParam=0.001)]).fit(
        data.where(F.col("race_year") <= LAST_SEASON_TRAINED))
    scored = model.transform(data.where(F.col("race_year") == SCORED_SEASON))
    return scored.select("result_id", "race_id", "driver_id",
                         vector_to_array("probability")[1].alias("p_podium"))


def finishing_position_model(results: DataFrame, races: DataFrame, qualifying: DataFrame,
                             seed: int = 7) -> DataFrame:
    """Predicted finishing order for every 2021 result.

    A boosted-tree model with absolute loss learns the correction to the
    grid slot (a pit-lane start counted as last), so its starting point is
    the grid itself and it only moves away where past seasons say so.
    """
    data = pre_race_features(results, races, qualifying).withColumn(
        "correction", F.col("position_order") - F.col("grid_or_last"))
    features = ["grid_or_last", "quali_slot", "has_quali", "field"] + FORM
    train = data.where(F.col("race_year") <= LAST_SEASON_TRAINED).where(
        F.col("position_order").isNotNull())
    model = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep"),
        GBTRegressor(featuresCol="features", labelCol="correction", lossType="absolute",
                     maxIter=40, maxDepth=4, stepSize=0.2, seed=seed)]).fit(train)
    scored = model.transform(data.where(F.col("race_year") == SCORED_SEASON))
    return scored.select("result_id", "race_id", "driver_id",
                         F.greatest(F.lit(1.0), F.col("grid_or_last") + F.col("prediction"))
                         .alias("predicted_order"))
