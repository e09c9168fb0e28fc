"""Held-out quality of the pre-race models on the 2021 season."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from pitwall.plans import current, jobs, models
from pitwall.sources.raw import read_raw

from conftest import raw_dir


def _held_out(spark, raw):
    res = current.results(read_raw(spark, raw, "results"))
    races = current.dimension("races", read_raw(spark, raw, "races"))
    q = current.qualifying(read_raw(spark, raw, "qualifying"))
    return models.pre_race_features(res, races, q).where(F.col("race_year") == 2021)


@pytest.mark.parametrize("data", ["sf0.01", "sf0.1"])
def test_podium_model_ranks_at_least_as_well_as_the_grid(spark, data_root, data):
    raw = raw_dir(data_root, data)
    held = _held_out(spark, raw)
    got = jobs.podium_model(spark, raw)
    assert got.count() == held.count()
    assert got.where((F.col("p_podium") < 0) | (F.col("p_podium") > 1)).count() == 0
    scored = held.join(got, ["result_id", "race_id", "driver_id"]).withColumn(
        "minus_grid", -F.col("grid_or_last"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_podium", labelCol="label_podium")
    base = BinaryClassificationEvaluator(rawPredictionCol="minus_grid", labelCol="label_podium")
    assert auc.evaluate(scored) >= base.evaluate(scored) - 0.02


@pytest.mark.parametrize("data", ["sf0.01", "sf0.1"])
def test_finishing_model_beats_the_grid_on_absolute_error(spark, data_root, data):
    raw = raw_dir(data_root, data)
    held = _held_out(spark, raw)
    got = jobs.finishing_position_model(spark, raw)
    assert got.count() == held.count()
    assert got.where(F.col("predicted_order") < 1).count() == 0
    err = held.join(got, ["result_id", "race_id", "driver_id"]).agg(
        F.avg(F.abs(F.col("predicted_order") - F.col("position_order"))).alias("model"),
        F.avg(F.abs(F.col("grid_or_last") - F.col("position_order"))).alias("grid")).first()
    assert err.model <= err.grid
