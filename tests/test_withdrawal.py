"""Withdrawn deliveries and restated standings against replays and hand-written rows."""

import pytest
from pyspark.sql import functions as F

from pitwall.operators.writes import replace_table
from pitwall.plans import current, jobs, load_checks, marts, pipeline, restatement, rollback
from pitwall.plans.warehouse import ALL_TABLES, Warehouse
from pitwall.session import new_run_folder
from pitwall.sources.raw import delivery_dates, read_raw

from conftest import raw_dir, rows_of, same_rows

RUN_TIME = ("ingestion_date", "created_date", "updated_date")


def table(wh, name):
    rows = wh.read(name)
    if "updated_date" in rows.columns:
        rows = rows.withColumn("updated", F.col("updated_date").isNotNull())
    return rows_of(rows.drop(*RUN_TIME).collect())


def test_tables_equal_a_replay_without_the_withdrawn_delivery(spark, data_root):
    raw = raw_dir(data_root, "sf0.001")
    dates = delivery_dates(spark, raw)
    wh = jobs.copied_warehouse(spark, raw, "withdrawn")
    rollback.withdraw_delivery(spark, wh, raw, dates[-2], jobs.SOURCE)
    without = Warehouse.fresh(spark, new_run_folder(spark, "without"))
    pipeline.replay(spark, without, raw, jobs.SOURCE, dates=[d for d in dates if d != dates[-2]])
    for name in ALL_TABLES:
        assert same_rows(table(wh, name), table(without, name)), name
    assert load_checks.processed_deliveries(spark, wh) == [d for d in dates if d != dates[-2]]
    # A second, latest delivery goes too, and the first one stays away.
    rollback.withdraw_delivery(spark, wh, raw, dates[-1], jobs.SOURCE)
    held = {r.file_date for r in rollback.held_by_delivery(wh).collect()}
    assert held == {*dates[:-2], None}
    assert {r.file_date for r in wh.read("drivers").select("file_date").distinct().collect()} == {dates[-3]}


def test_restating_twice_finds_no_changes(spark, data_root):
    raw = raw_dir(data_root, "sf0.001")
    wh = jobs.copied_warehouse(spark, raw, "restated")
    # A made-up change of name that no merge has carried into old rows.
    busiest = wh.read("results").groupBy("driver_id").count().orderBy(F.desc("count")).first()[0]
    renamed = F.when(F.col("driver_id") == busiest, "New Name").otherwise(F.col("name"))
    replace_table(current.processed("drivers", read_raw(spark, raw, "drivers")).withColumn("name", renamed),
                  wh.spec("drivers"))
    before = {(r.race_year, r.driver_name, r.driver_nationality): r for r in wh.read("driver_standings").collect()}
    changes = restatement.restate(spark, wh).collect()
    after = {(r.race_year, r.driver_name, r.driver_nationality): r for r in wh.read("driver_standings").collect()}
    differ = {k for k in {*before, *after}
              if [*before.get(k, ())][3:] != [*after.get(k, ())][3:]}
    assert {tuple(c)[:3] for c in changes} == differ and len(changes) == len(differ) > 0
    assert restatement.restate(spark, wh).collect() == []


def test_a_changed_name_gives_two_rows(spark):
    standings = "race_year int, driver_name string, driver_nationality string, total_points double, wins long, rank int"
    # Made-up standings: one driver renamed, one unchanged, one without a name that gains points.
    old = spark.createDataFrame([(2020, "Ann Old", "X", 9.0, 1, 1), (2020, "Bo", None, 4.0, 0, 2),
                                 (2020, None, "Y", 1.0, 0, 3)], standings)
    new = spark.createDataFrame([(2020, "Ann New", "X", 9.0, 1, 1), (2020, "Bo", None, 4.0, 0, 2),
                                 (2020, None, "Y", 2.0, 0, 3)], standings)
    got = {tuple(r) for r in restatement.standing_changes(old, new).collect()}
    assert got == {(2020, "Ann Old", "X", 9.0, None, 1, None, 1, None), (2020, "Ann New", "X", None, 9.0, None, 1, None, 1),
                   (2020, None, "Y", 1.0, 2.0, 0, 0, 3, 3)}


RESULT = "race_id long, race_year int, driver_name string, points float, file_date string"


def test_a_race_that_moves_to_another_season_keeps_one_row_per_driver(spark):
    wh = Warehouse.fresh(spark, new_run_folder(spark, "moved"))

    def send(rows):
        df = spark.createDataFrame(rows, RESULT)
        absent = [F.lit(None).cast("string").alias(c) for c in wh.spec("race_results").columns if c not in df.columns]
        marts.upsert_race_results(spark, wh, df.select("*", *absent))
        return {tuple(r) for r in wh.read("race_results").select(*df.columns).collect()}

    # Made-up results; an unknown name replaces only what its own delivery sent.
    send([(7, 2020, "Ann", 9.0, "a"), (7, 2020, None, 1.0, "a"), (8, 2020, "Bo", 4.0, "a")])
    later = [(7, 2021, "Ann", 9.0, "b"), (7, 2021, None, 2.0, "b")]
    want = {*later, (7, 2020, None, 1.0, "a"), (8, 2020, "Bo", 4.0, "a")}
    assert send(later) == want
    assert send(later) == want


@pytest.mark.parametrize("points,stored", [(4.5, 4), (-0.5, 0), (None, None)])
def test_declared_types_govern_what_is_stored(spark, points, stored):
    from pitwall.operators.writes import cast_to_schema

    wh = Warehouse.fresh(spark, new_run_folder(spark, "typed"))
    types = wh.create_typed("calculated_race_results", marts.SCORED_TYPES)
    assert types == wh.create_typed("calculated_race_results", "race_year string")
    rows = spark.createDataFrame([(points, 3)], "points float, position long")
    assert [tuple(r) for r in cast_to_schema(rows, types).collect()] == [(3, stored)]
