"""Analytics on hand-written rows with missing rounds, circuits, orders and odd times."""

from pyspark.sql import functions as F

from pitwall.functions.columns import TIME_OF_DAY
from pitwall.plans import analytics

RESULTS = "race_id long, driver_id long, constructor_id long, position int, position_order int, points double"
RACES = "race_id long, race_year int, round int, circuit_id long"


def test_results_of_a_race_without_round_stay(spark):
    results = spark.createDataFrame([(1, 5, 9, 1, 1, 10.0), (2, 5, 9, 2, 2, 6.0)], RESULTS)
    races = spark.createDataFrame([(1, 2020, 1, 3), (2, 2020, None, 3)], RACES)
    got = {r.race_id: (r.cum_points, r.cum_wins, r.rank_after)
           for r in analytics.standings_progression(results, races).collect()}
    assert got == {1: (10.0, 1, 1), 2: (None, None, None)}


def test_teammate_with_unknown_order_keeps_the_position(spark):
    results = spark.createDataFrame([(1, 5, 9, 1, 1, 0.0), (1, 6, 9, 2, None, 0.0)], RESULTS)
    races = spark.createDataFrame([(1, 2020, 1, 3)], RACES)
    row = analytics.teammate_head_to_head(results, races).first()
    assert (row.races, row.a_ahead, row.b_ahead, row.both_classified) == (1, 0, 0, 1)


def test_laps_of_an_unknown_circuit_have_a_record(spark):
    laps = spark.createDataFrame([(1, 5, 1, 900), (1, 5, 2, 800)],
                                 "race_id long, driver_id long, lap int, milliseconds int")
    races = spark.createDataFrame([(1, 2020, 1, None)], RACES)
    circuits = spark.createDataFrame([(3, "Ring")], "circuit_id long, name string")
    row = analytics.circuit_lap_records(laps, races, circuits).first()
    assert (row.circuit_id, row.circuit_name, row.record_ms, row.lap) == (None, None, 800, 2)


def test_a_line_feed_is_no_part_of_a_time(spark):
    times = spark.createDataFrame([("14:00:00",), ("14:00:00\n",)], "t string")
    assert [r[0] for r in times.select(F.col("t").rlike(TIME_OF_DAY)).collect()] == [True, False]
