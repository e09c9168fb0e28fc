"""Upsert, merge and partition-overwrite semantics on small hand-built tables."""

import datetime
import os
import uuid

import pytest
from pyspark.sql import functions as F

from pitwall.datasets import first_race, race_bucket
from pitwall.operators import writes
from pitwall.operators.writes import (TableSpec, append_partitioned, clear_partitions,
                                      fail_on_conflicting_keys, overwrite_partitions, read_table,
                                      replace_table, restore_partitions, upsert_all, upsert_columns, upsert_plan)
from pitwall.session import new_run_folder

SCHEMA = "k bigint, p int, v string"


def _spec(spark, partition="p"):
    root = spark.sparkContext.getCheckpointDir()
    return TableSpec(f"{root}/t-{uuid.uuid4().hex}", ("k", "p", "v"), partition)


def _files(path):
    out = {}
    for d, _, names in os.walk(path.replace("file:", "")):
        for n in names:
            if n.endswith(".parquet"):
                full = os.path.join(d, n)
                out[full] = os.stat(full).st_mtime_ns
    return out


def _rows(spark, spec):
    return sorted(tuple(r) for r in read_table(spark, spec).collect())


def test_upsert_replaces_matches_inserts_new_and_keeps_other_partitions(spark):
    spec = _spec(spark)
    upsert_all(spark, spark.createDataFrame([(1, 0, "a"), (2, 1, "b")], SCHEMA), spec, ["k"])
    before = _files(spec.path)
    upsert_all(spark, spark.createDataFrame([(2, 1, "B"), (3, 1, "c")], SCHEMA), spec, ["k"])
    assert _rows(spark, spec) == [(1, 0, "a"), (2, 1, "B"), (3, 1, "c")]
    after = _files(spec.path)
    untouched = {f: t for f, t in before.items() if "p=0" in f}
    assert untouched and all(after.get(f) == t for f, t in untouched.items())


def test_upsert_is_idempotent(spark):
    spec = _spec(spark)
    src = spark.createDataFrame([(1, 0, "a"), (2, 1, "b")], SCHEMA)
    upsert_all(spark, src, spec, ["k"])
    upsert_all(spark, src, spec, ["k"])
    assert _rows(spark, spec) == [(1, 0, "a"), (2, 1, "b")]


def test_empty_change_set_changes_nothing(spark):
    spec = _spec(spark)
    upsert_all(spark, spark.createDataFrame([(1, 0, "a")], SCHEMA), spec, ["k"])
    before = _files(spec.path)
    upsert_all(spark, spark.createDataFrame([], SCHEMA), spec, ["k"])
    assert _rows(spark, spec) == [(1, 0, "a")]
    assert _files(spec.path) == before


def test_null_keys_never_match_unless_null_safe(spark):
    spec = _spec(spark)
    src = spark.createDataFrame([(None, 0, "x")], SCHEMA)
    upsert_all(spark, src, spec, ["k"])
    upsert_all(spark, src, spec, ["k"])
    assert len(_rows(spark, spec)) == 2
    safe = _spec(spark)
    upsert_all(spark, src, safe, ["k"], null_safe=True)
    upsert_all(spark, src, safe, ["k"], null_safe=True)
    assert len(_rows(spark, safe)) == 1


def test_conflicting_rows_fail_before_anything_is_written(spark):
    spec = _spec(spark)
    upsert_all(spark, spark.createDataFrame([(1, 0, "a")], SCHEMA), spec, ["k"])
    bad = spark.createDataFrame([(1, 0, "x"), (1, 0, "y")], SCHEMA)
    checked = fail_on_conflicting_keys(bad, ["k"], ["k", "p", "v"], "conflict")
    with pytest.raises(Exception, match="conflict"):
        upsert_all(spark, checked, spec, ["k"])
    assert _rows(spark, spec) == [(1, 0, "a")]


def test_verbatim_repeats_collapse(spark):
    rows = spark.createDataFrame([(1, 0, "a"), (1, 0, "a"), (2, 0, None), (2, 0, None)], SCHEMA)
    out = fail_on_conflicting_keys(rows, ["k"], ["k", "p", "v"], "conflict")
    assert sorted(tuple(r) for r in out.collect()) == [(1, 0, "a"), (2, 0, None)]


def test_key_check_within_groups_of_several_keys(spark):
    rows = [(1, 0, "a"), (2, 0, "a"), (1, 0, "a"), (3, 1, "b"), (2, 0, "a"), (None, 0, "c"), (None, 0, "d")]
    out = fail_on_conflicting_keys(spark.createDataFrame(rows, SCHEMA), ["k"], ["p", "v"], "conflict",
                                   cluster=[F.col("p")])
    assert sorted(r.k or 0 for r in out.collect()) == [0, 1, 2, 3]
    bad = spark.createDataFrame([*rows, (2, 0, None)], SCHEMA)
    with pytest.raises(Exception, match="conflict"):
        fail_on_conflicting_keys(bad, ["k"], ["p", "v"], "conflict", cluster=[F.col("p")]).collect()


def test_a_small_write_starts_one_task(spark):
    spec = _spec(spark)
    replace_table(spark.createDataFrame([(i, i, "a") for i in range(12)], SCHEMA), spec)
    # Spark numbers data files by the task that wrote them.
    files = spark.read.parquet(spec.path).select(F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1)).collect()
    assert len(files) == 12 and len(set(files)) == 1


def test_overwrite_partitions_replaces_only_present_partitions(spark):
    spec = _spec(spark)
    overwrite_partitions(spark.createDataFrame([(1, 0, "a"), (2, 1, "b")], SCHEMA), spec)
    overwrite_partitions(spark.createDataFrame([(3, 1, "c")], SCHEMA), spec)
    assert _rows(spark, spec) == [(1, 0, "a"), (3, 1, "c")]


def test_clearing_and_appending_equals_overwriting(spark):
    specs, rows = [_spec(spark), _spec(spark)], [(1, 0, "a"), (2, 1, "b"), (3, None, "n")]
    for spec in specs:
        append_partitioned(spark.createDataFrame(rows, SCHEMA), spec)
    batch = spark.createDataFrame([(4, 1, "c"), (5, None, "m")], SCHEMA)
    overwrite_partitions(batch, specs[0])
    clear_partitions(spark, specs[1], [1, None, 7])
    assert _rows(spark, specs[1]) == [(1, 0, "a")]
    append_partitioned(batch, specs[1])
    assert len(_rows(spark, specs[0])) == 3
    assert set(_rows(spark, specs[0])) == set(_rows(spark, specs[1]))


def test_restored_partitions_hold_exactly_the_given_rows(spark):
    spec = _spec(spark)
    overwrite_partitions(spark.createDataFrame([(1, 0, "a"), (2, 1, "b"), (3, 2, "c")], SCHEMA), spec)
    restore_partitions(read_table(spark, spec).where("p = 1").selectExpr("k + 1 k", "p", "v"), spec, [1, 2])
    assert _rows(spark, spec) == [(1, 0, "a"), (3, 1, "b")]


MERGE_SCHEMA = ("race_year int, team_name string, driver_id bigint, driver_name string, "
                "race_id bigint, position int, points int, calculated_points int")
MERGE_COLS = ("race_year", "team_name", "driver_id", "driver_name", "race_id", "position",
              "points", "calculated_points", "created_date", "updated_date")


def test_column_merge_updates_only_listed_columns(spark):
    root = spark.sparkContext.getCheckpointDir()
    spec = TableSpec(f"{root}/m-{uuid.uuid4().hex}", MERGE_COLS, "race_year")
    t1 = datetime.datetime(2021, 3, 21, tzinfo=datetime.timezone.utc)
    t2 = datetime.datetime(2021, 3, 28, tzinfo=datetime.timezone.utc)
    # Made-up scored rows for the test.
    first = spark.createDataFrame([(2020, "Red", 1, "A B", 10, 3, 15, 8),
                                   (2020, "Red", 2, "C D", 10, 5, 10, 6)], MERGE_SCHEMA)
    upsert_columns(spark, first, spec, ["driver_id", "race_id"],
                   ["position", "points", "calculated_points"], F.lit(t1))
    # A re-scored finish with a new team name, and one new row.
    second = spark.createDataFrame([(2020, "Blue", 1, "A B", 10, 2, 18, 9),
                                    (2020, "Blue", 3, "E F", 10, 7, 6, 4)], MERGE_SCHEMA)
    upsert_columns(spark, second, spec, ["driver_id", "race_id"],
                   ["position", "points", "calculated_points"], F.lit(t2))
    got = {r.driver_id: r for r in read_table(spark, spec).collect()}
    assert (got[1].team_name, got[1].position, got[1].points) == ("Red", 2, 18)
    assert got[1].created_date.date() == t1.date() and got[1].updated_date.date() == t2.date()
    assert got[2].position == 5 and got[2].updated_date is None
    assert got[3].created_date.date() == t2.date() and got[3].updated_date is None


def test_column_merge_rejects_duplicate_source_keys(spark):
    root = spark.sparkContext.getCheckpointDir()
    spec = TableSpec(f"{root}/m-{uuid.uuid4().hex}", MERGE_COLS, "race_year")
    dup = spark.createDataFrame([(2020, "Red", 1, "A B", 10, 3, 15, 8),
                                 (2020, "Red", 1, "A B", 10, 4, 12, 7)], MERGE_SCHEMA)
    with pytest.raises(Exception, match="merge key"):
        upsert_columns(spark, dup, spec, ["driver_id", "race_id"],
                       ["position", "points", "calculated_points"], F.current_timestamp())


def test_upsert_into_an_unpartitioned_table(spark):
    spec = _spec(spark, partition=None)
    upsert_all(spark, spark.createDataFrame([(1, 0, "a"), (2, 1, "b")], SCHEMA), spec, ["k"])
    upsert_all(spark, spark.createDataFrame([(2, 1, "B"), (3, 1, "c")], SCHEMA), spec, ["k"])
    assert _rows(spark, spec) == [(1, 0, "a"), (2, 1, "B"), (3, 1, "c")]


@pytest.mark.parametrize("partition", ["p", None])
def test_a_merge_cut_off_while_files_are_replaced_loses_no_row(spark, monkeypatch, partition):
    spec = _spec(spark, partition)
    upsert_all(spark, spark.createDataFrame([(1, 0, "a"), (2, 1, "b"), (3, 1, "c")], SCHEMA), spec,
               ["k"])

    def die(*_):
        # What a job leaves that ends after the old files are deleted.
        for path in _files(f"{spec.path}/p=1" if partition else spec.path):
            os.remove(path)
        raise RuntimeError("lost")

    change = spark.createDataFrame([(2, 1, "B")], SCHEMA)
    with monkeypatch.context() as patch:
        patch.setattr(writes, "_put_in_place", die)
        with pytest.raises(RuntimeError, match="lost"):
            upsert_all(spark, change, spec, ["k"])
    spark.catalog.clearCache()
    assert (3, 1, "c") not in _rows(spark, spec)
    upsert_all(spark, change, spec, ["k"])
    assert _rows(spark, spec) == [(1, 0, "a"), (2, 1, "B"), (3, 1, "c")]
    upsert_all(spark, spark.createDataFrame([(3, 1, "C")], SCHEMA), spec, ["k"])
    assert _rows(spark, spec) == [(1, 0, "a"), (2, 1, "B"), (3, 1, "C")]


def test_race_partitions_stay_few_and_hold_consecutive_races(spark):
    ids = spark.range(0, 4_000_000, 100).select("id", race_bucket(F.col("id")).alias("bucket"))
    buckets = ids.groupBy("bucket").agg(F.min("id").alias("first")).orderBy("first").collect()
    assert [b.bucket for b in buckets] == list(range(len(buckets)))
    assert [first_race(b.bucket) for b in buckets] == [b.first for b in buckets]
    assert len(buckets) < 200
    edges = [200 * 2 ** k + d for k in range(5, 40) for d in (-1, 0)]
    got = spark.createDataFrame([(e,) for e in edges], "id long").select("id", race_bucket(F.col("id")).alias("b")).collect()
    assert all(first_race(r.b) <= r.id < first_race(r.b + 1) for r in got)


def test_upsert_drops_untouched_partitions_before_any_shuffle(spark):
    spec = TableSpec(new_run_folder(spark, "touched") + "/t", ("race_id", "v"), "race_bucket",
                     lambda df: race_bucket(df["race_id"]))
    rows = spark.range(1000).select(F.col("id").alias("race_id"), F.lit(0).alias("v"))
    upsert_all(spark, rows, spec, ["race_id"])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = upsert_plan(spark, rows.where("race_id < 10"), spec, ["race_id"])._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin [race_bucket" in plan and "LeftSemi" in plan


def test_reading_a_table_of_many_partitions_starts_no_job(spark):
    spec = _spec(spark)
    replace_table(spark.createDataFrame([(i, i, "a") for i in range(100)], SCHEMA), spec)
    spark.sparkContext.setJobGroup("listing", "read a table of 100 partitions")
    try:
        rows = read_table(spark, spec)
    finally:
        spark.sparkContext.setJobGroup("other", "other jobs")
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("listing")) == 0
    assert rows.count() == 100
