"""The incremental jobs end in the state the one-pass computation describes."""

import pytest
from pyspark.sql import functions as F

from pitwall.plans import current, jobs, load_checks, pipeline
from pitwall.plans.warehouse import Warehouse
from pitwall.session import new_run_folder
from pitwall.sources.raw import delivery_dates, raw_tables, read_delivery

from conftest import raw_dir, rows_of, same_rows

RUN_TIME = ("ingestion_date", "created_date")


def _without_run_time(df):
    return df.drop(*[c for c in RUN_TIME if c in df.columns])


def _assert_same(a, b):
    got = rows_of(_without_run_time(a).collect())
    want = rows_of(_without_run_time(b).select(*_without_run_time(a).columns).collect())
    assert same_rows(got, want), (len(got), len(want))


@pytest.fixture(scope="module")
def replayed(spark, data_root):
    raw = raw_dir(data_root, "sf0.001")
    return raw, jobs.replayed_warehouse(spark, raw)


@pytest.mark.parametrize("name", ["results", "pit_stops", "lap_times", "qualifying", "circuits",
                                  "races", "constructors", "drivers"])
def test_processed_tables_equal_one_pass_state(spark, replayed, name):
    raw, wh = replayed
    state = current.processed(name, raw_tables(spark, raw)[name], jobs.SOURCE)
    _assert_same(wh.read(name), state)


def test_race_results_equal_one_pass_state(spark, replayed):
    raw, wh = replayed
    _assert_same(wh.read("race_results"), current.race_results_state(raw_tables(spark, raw)))


def test_scored_table_equals_one_pass_state(spark, replayed):
    raw, wh = replayed
    stored = wh.read("calculated_race_results").withColumn(
        "updated", F.col("updated_date").isNotNull()).drop("updated_date")
    state = current.scored_state(raw_tables(spark, raw)).withColumn(
        "updated", F.col("updated_date").isNotNull()).drop("updated_date")
    _assert_same(stored, state)


def test_rerunning_a_delivery_changes_only_run_times(spark, data_root):
    raw = raw_dir(data_root, "sf0.001")
    wh = Warehouse.fresh(spark, new_run_folder(spark, "rerun"))
    dates = delivery_dates(spark, raw)
    pipeline.replay(spark, wh, raw, "test", dates=dates[:2])
    before = {t: rows_of(_without_run_time(wh.read(t)).collect())
              for t in ("results", "lap_times", "race_results", "driver_standings")}
    pipeline.process_delivery(spark, wh, raw, dates[1], "test")
    for t, rows in before.items():
        assert same_rows(rows_of(_without_run_time(wh.read(t)).collect()), rows), t


def test_a_date_without_delivery_fails_before_writing(spark, data_root):
    raw = raw_dir(data_root, "sf0.001")
    wh = Warehouse.fresh(spark, new_run_folder(spark, "empty"))
    with pytest.raises(ValueError):
        pipeline.process_delivery(spark, wh, raw, "1999-01-01", "test")
    assert not wh.exists("results")


def test_partition_reload_keeps_only_latest_delivery_rows_per_race(spark, data_root):
    raw = raw_dir(data_root, "sf0.001")
    got = jobs.reload_result_partitions(spark, raw)
    res = current.delivered_results(raw_tables(spark, raw)["results"])
    last = res.groupBy("race_id").agg(F.max("file_date").alias("last"))
    want = res.join(last, "race_id").where(F.col("file_date") == F.col("last")).drop("last")
    _assert_same(got, want)


def test_backfill_makes_the_replayed_delivery_win(spark, data_root):
    raw = raw_dir(data_root, "sf0.001")
    got = jobs.replay_old_delivery(spark, raw)
    dates = delivery_dates(spark, raw, ["results"])
    res = current.delivered_results(raw_tables(spark, raw)["results"])
    again = res.where(F.col("file_date") == dates[1])
    state = current.results(raw_tables(spark, raw)["results"])
    rest = state.join(again.select("result_id", "race_id"), ["result_id", "race_id"], "left_anti")
    _assert_same(got, rest.unionByName(again))


def test_the_load_history_equals_a_full_count_after_each_run(spark, data_root):
    raw = raw_dir(data_root, "sf0.001")
    wh = Warehouse.fresh(spark, new_run_folder(spark, "load-checks"))
    counted = {}
    for d in delivery_dates(spark, raw)[:3]:
        pipeline.process_delivery(spark, wh, raw, d, "test")
        for table, part in load_checks.PART_OF.items():
            for r in wh.read(table).groupBy(part).count().collect():
                counted[d, table, r[0]] = r[1]
    got = load_checks.load_check_history(spark, wh).collect()
    assert {(r.file_date, r.table_name, r.part): r.rows for r in got} == counted and len(got) == len(counted)
    pairs = wh.read("results").groupBy("race_id", "driver_id").count().where("count > 1").groupBy("race_id").count()
    assert {r.part: r.repeated for r in got if r.file_date == d and r.repeated} == {r[0]: r[1] for r in pairs.collect()}
    assert {r.repeated is None for r in got if r.table_name != "results"} == {True}


LAP_SCHEMA = ("raceId bigint, driverId bigint, lap int, position int, time string, "
              "milliseconds int, file_date string")


def test_conflicting_delivery_fails_without_writing(spark):
    from pitwall.plans import ingest

    wh = Warehouse.fresh(spark, new_run_folder(spark, "conflict"))
    # Made-up lap rows: the same lap sent twice with different times in one delivery.
    bad = spark.createDataFrame([(1, 7, 1, 3, "1:40.000", 100000, "2021-03-21"),
                                 (1, 7, 1, 3, "1:41.000", 101000, "2021-03-21")], LAP_SCHEMA)
    with pytest.raises(Exception, match="two different rows"):
        ingest.ingest_dataset(spark, wh, "lap_times", bad, "test")
    assert not wh.exists("lap_times")
    good = spark.createDataFrame([(1, 7, 1, 3, "1:40.000", 100000, "2021-03-21"),
                                  (1, 7, 1, 3, "1:40.000", 100000, "2021-03-21")], LAP_SCHEMA)
    ingest.ingest_dataset(spark, wh, "lap_times", good, "test")
    assert wh.read("lap_times").count() == 1
    later = bad.withColumn("file_date", F.lit("2021-03-28"))
    with pytest.raises(Exception, match="two different rows"):
        ingest.ingest_dataset(spark, wh, "lap_times", later, "test")
    assert [r.file_date for r in wh.read("lap_times").collect()] == ["2021-03-21"]


def test_first_delivery_without_rows_for_a_fact(spark, data_root):
    from pitwall.plans import ingest
    from pitwall.sources.raw import read_raw as raw_table

    src = raw_dir(data_root, "sf0.001")
    folder = new_run_folder(spark, "raw-copy")
    dates = delivery_dates(spark, src)
    for name in ("circuits", "races", "constructors", "drivers", "results", "pit_stops",
                 "lap_times", "qualifying"):
        df = raw_table(spark, src, name)
        if name == "pit_stops":
            df = df.where(F.col("file_date") != dates[0])
        df.write.parquet(f"{folder}/{name}.parquet")
    wh = Warehouse.fresh(spark, new_run_folder(spark, "empty-fact"))
    first = {r.table_name: r for r in ingest.ingest_batch(spark, wh, folder, dates[0],
                                                          "test").collect()}
    assert (first["pit_stops"].delivered, first["pit_stops"].stored) == (0, 0)
    assert first["results"].stored > 0
    second = {r.table_name: r for r in ingest.ingest_batch(spark, wh, folder, dates[1],
                                                           "test").collect()}
    assert second["pit_stops"].stored == second["pit_stops"].delivered > 0


def test_partition_reload_leaves_other_races_files_alone(spark, data_root):
    import os

    from pitwall.plans import ingest

    raw = raw_dir(data_root, "sf0.001")
    dates = delivery_dates(spark, raw, ["results"])
    wh = Warehouse.fresh(spark, new_run_folder(spark, "reload-files"))
    ingest.reload_result_partitions(spark, wh, raw, dates[0], "test")
    path = ingest.reloaded_results_spec(wh).path.replace("file:", "")

    def files():
        return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
                for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}

    before = files()
    weekly = {r.raceId for r in read_delivery(spark, raw, "results", dates[1])
              .select("raceId").distinct().collect()}
    ingest.reload_result_partitions(spark, wh, raw, dates[1], "test")
    after = files()
    for f, t in before.items():
        race = int(f.split("race_id=")[1].split(os.sep)[0])
        if race not in weekly:
            assert after.get(f) == t, f
    empty = wh.root + "/no-deliveries"
    for name in ("results",):
        read_delivery(spark, raw, name, dates[1]).where(F.lit(False)) \
            .write.parquet(f"{empty}/{name}.parquet")
    ingest.reload_result_partitions(spark, wh, empty, dates[1], "test")
    assert files() == after


def test_standings_follow_a_delivery_that_lands_later(spark, data_root):
    tables = raw_tables(spark, raw_dir(data_root, "sf0.001"))
    first, second = delivery_dates(spark, raw_dir(data_root, "sf0.001"))[:2]
    raw = new_run_folder(spark, "landing")

    def land(date):
        for name, table in tables.items():
            (table.where(F.col("file_date") == date).coalesce(1)
             .write.mode("append").parquet(f"{raw}/{name}.parquet"))

    land(first)
    before = rows_of(jobs.driver_standings(spark, raw).collect())
    land(second)
    after = jobs.driver_standings(spark, raw)
    assert rows_of(after.collect()) != before
    _assert_same(after, jobs.standings_snapshot(spark, raw))
    # A delivery older than the last one lands at last; later ones still win.
    third, fourth = delivery_dates(spark, raw_dir(data_root, "sf0.001"))[2:4]
    land(fourth)
    jobs.driver_standings(spark, raw)
    land(third)
    _assert_same(jobs.driver_standings(spark, raw), jobs.standings_snapshot(spark, raw))
