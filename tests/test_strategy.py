"""Stints, driver strength and season forecasts on hand-written rows and against exact solutions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.plans import jobs
from pitwall.plans.crossed_effects import crossed_effects, driver_strength
from pitwall.plans.forecasts import season_points_forecast
from pitwall.plans.stints import stint_pace

from conftest import raw_dir


def test_stints_with_two_stops_on_one_lap_and_missing_laps(spark):
    # Made up: car 1 stops on laps 3 (twice), 6 (a lap never recorded) and one unknown lap.
    times = {1: 99, 2: 80, 3: 100, 4: 95, 5: 70, 7: 90, 8: 71, 9: None, 10: 75}
    laps = spark.createDataFrame([(1, 1, lap, ms) for lap, ms in times.items()] + [(1, 2, 4, 50), (2, 1, 1, 60)],
                                 "race_id long, driver_id long, lap int, milliseconds int")
    stops = spark.createDataFrame([(1, 1, 1, 3), (1, 1, 2, 3), (1, 1, 3, 6), (1, 1, 4, None), (1, 9, 1, 1)],
                                  "race_id long, driver_id long, stop int, lap int")
    got = sorted(tuple(r) for r in stint_pace(laps, stops).collect())
    assert got == [(1, 1, 1, 1, 3, 3, 80.0, None), (1, 1, 2, 4, 5, 2, 70.0, None), (1, 1, 3, 7, 10, 4, 73.0, 2.0),
                   (1, 2, 1, 4, 4, 1, None, None)]


def exact(rows, penalty=10.0):
    """The same least-squares problem as one dense system."""
    firsts, seconds = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    x = np.zeros((len(rows), 1 + len(firsts) + len(seconds)))
    for i, (a, b, _) in enumerate(rows):
        x[i, [0, 1 + firsts.index(a), 1 + len(firsts) + seconds.index(b)]] = 1
    ridge = np.diag([0.0] + [penalty] * (x.shape[1] - 1))
    found = np.linalg.solve(x.T @ x + ridge, x.T @ np.array([float(r[2]) for r in rows]))
    return {a: found[0] + found[1 + i] for i, a in enumerate(firsts)}


def test_crossed_effects_equal_the_exact_solution(spark):
    rng = np.random.default_rng(6)
    # Made up: one first group holds a third of all rows, and two islands share no group.
    rows = [(0 if rng.random() < 0.33 else int(rng.integers(1, 40)), int(rng.integers(0, 25))) for _ in range(3000)]
    rows = [(a, b, float(5 + a / 9 - b / 5 + rng.standard_normal())) for a, b in rows] + [(99, 99, 30.0)]
    df = spark.createDataFrame(rows + [(1, 1, None), (None, 1, 5.0)], "a long, b long, y double")
    got = {r.a: r.level + r.share for r in crossed_effects(df, "a", "b", "y").collect()}
    want = exact(rows)
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-4 for k in want)


def test_crossed_effects_collect_no_table_on_the_driver(spark):
    df = spark.createDataFrame([(i % 7, i % 5, float(i % 11)) for i in range(99)], "a long, b long, y double")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    try:
        assert len(crossed_effects(df, "a", "b", "y").collect()) == 7
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_effects_of_an_empty_table(spark):
    assert crossed_effects(spark.createDataFrame([], "a long, b long, y double"), "a", "b", "y").collect() == []


def test_driver_strength_counts_and_shifts(spark):
    # Made up: driver 1 is ahead of driver 2 in the same car; driver 3 has a slow car.
    results = [(r, d, t, o) for r in range(8) for d, t, o in ((1, 5, 1), (2, 5, 2), (3, 6, 3))]
    frame = lambda plus: spark.createDataFrame(
        [(r, d, t, o + plus) for r, d, t, o in results] + [(0, 1, 5, None), (99, 1, 5, 7)],
        "race_id long, driver_id long, constructor_id long, position_order int")
    races = spark.createDataFrame([(r, 2000 + r % 2) for r in range(8)], "race_id long, race_year int")
    got = {r.driver_id: r for r in driver_strength(frame(0), races).collect()}
    assert [(got[d].starts, got[d].cars, got[d].mean_order) for d in (1, 2, 3)] == [(8, 2, 1.0), (8, 2, 2.0), (8, 2, 3.0)]
    assert got[1].expected_order < got[2].expected_order < got[3].expected_order < 3
    later = {r.driver_id: r.expected_order for r in driver_strength(frame(100), races).collect()}
    assert all(abs(later[d] - got[d].expected_order - 100) < 0.01 for d in got)


def test_forecast_sees_no_later_result(spark):
    races = [(y * 10 + i, y, None if i == 3 else f"{y}-0{i + 1}-01") for y in (2009, 2010, 2011) for i in range(4)]
    calendar = spark.createDataFrame(races, "race_id long, race_year int, race_date string")
    results = lambda last: spark.createDataFrame(
        [(r, d, float(10 - d) if r < 20112 else last) for r, _, _ in races for d in range(5)] + [(20112, 7, 9.0)],
        "race_id long, driver_id long, points double")
    got = [sorted((*r[:3], round(r[3], 6), r[4]) for r in season_points_forecast(results(x), calendar).collect())
           for x in (0.0, 50.0)]
    assert got[0] == got[1]
    assert [(r[1], r[2], r[4]) for r in got[0]] == [(d, 2.0 * (10 - d), d + 1) for d in range(5)]
    assert all(abs(r[3] - 2 * r[2]) < 0.01 for r in got[0])


@pytest.mark.parametrize("data", ["sf0.01", "sf0.1"])
def test_forecasts_are_no_worse_than_going_on_as_before(spark, data_root, data):
    raw = raw_dir(data_root, data)
    rows = jobs.season_points_forecast(spark, raw)
    halves = jobs.mid_season(spark, raw).select("race_year", "driver_id", "later_points", "left", "half")
    true = F.col("points_so_far") + F.col("later_points")
    errors = rows.join(halves, ["race_year", "driver_id"]).agg(
        F.avg(F.abs(F.col("forecast_points") - true)).alias("model"),
        F.avg(F.abs(F.col("points_so_far") * (1 + F.col("left") / F.col("half")) - true)).alias("plain")).first()
    print(data, errors)
    assert errors.model <= errors.plain
