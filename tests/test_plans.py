"""Physical plans: filters reach the scan, no row-at-a-time Python, no cartesian products."""

import re

import pytest
from pyspark.sql import functions as F

from pitwall.plans import analytics, jobs
from pitwall.plans.ingest import shape_delivery
from pitwall.sources.raw import read_delivery, read_raw

from conftest import raw_dir

DIRECT = ["race_summary", "lap_position_changes", "driver_career_summary",
          "constructor_season_summary", "fastest_lap_per_race", "lap_time_stats",
          "pit_stop_summary", "grid_to_finish_gain", "standings_progression",
          "teammate_head_to_head", "circuit_lap_records", "gap_to_leader",
          "qualifying_best_times", "approx_lap_time_quantiles", "approx_season_participation",
          "orphan_results", "validate_lap_times", "namesake_collisions", "result_corrections",
          "late_fact_rows", "driver_snapshot_changes", "season_champions", "dominant_drivers",
          "top_driver_trend", "affected_seasons"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_delivery_date_is_pushed_into_the_scan(spark, data_root):
    df = read_delivery(spark, raw_dir(data_root, "sf0.001"), "results", "2021-03-28")
    plan = _plan(df.select("resultId"))
    assert "PushedFilters: [IsNotNull(file_date), EqualTo(file_date,2021-03-28)]" in plan
    assert "ReadSchema: struct<resultId:bigint,file_date:string>" in plan


@pytest.mark.parametrize("name", DIRECT)
def test_no_row_python_udfs_or_cartesian_product(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, raw_dir(data_root, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_lap_windows_reuse_the_race_partitioning(spark, data_root):
    plan = _plan(jobs.lap_time_stats(spark, raw_dir(data_root, "sf0.001")))
    # One exchange by race for the state, none more for the per-car aggregate.
    assert plan.count("Exchange hashpartitioning") == 1


def test_upsert_reads_only_touched_partitions(spark, data_root):
    from pitwall.operators.writes import upsert_plan
    from pitwall.plans import ingest
    from pitwall.plans.warehouse import Warehouse
    from pitwall.session import new_run_folder

    raw = raw_dir(data_root, "sf0.001")
    wh = Warehouse.fresh(spark, new_run_folder(spark, "plan"))
    ingest.ingest_dataset(spark, wh, "results", read_delivery(spark, raw, "results", "2021-03-21"),
                          "test")
    weekly = ingest.shape_delivery("results", read_delivery(spark, raw, "results", "2021-03-28"),
                                   "test")
    plan = upsert_plan(spark, weekly, wh.spec("results"), ["result_id", "race_id"])
    plan.write.format("noop").mode("overwrite").save()
    assert "dynamicpruning" in _plan(plan)


def test_key_check_of_a_lap_delivery_groups_rows_by_race(spark, data_root):
    raw = raw_dir(data_root, "sf0.001")
    laps = shape_delivery("lap_times", read_raw(spark, raw, "lap_times"), "test")
    plan = _plan(laps)
    grouped_by = re.search(r"windowspecdefinition\((.*?) ASC", plan).group(1)
    assert "race_id" in grouped_by and "driver_id" not in grouped_by
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("name", ["lap_times", "results"])
def test_first_load_of_a_fact_shuffles_and_sorts_once(spark, data_root, name):
    raw = raw_dir(data_root, "sf0.001")
    rows = shape_delivery(name, read_delivery(spark, raw, name, "2021-03-21"), "test", with_bucket=True)
    # A partitioned write needs its rows sorted by the partition column.
    plan = _plan(rows.sortWithinPartitions("race_bucket"))
    assert plan.count("Exchange") == 1
    assert len(re.findall(r"\bSort \[", plan)) == 1


def test_more_laps_make_more_tasks(spark):
    """A task's share of the laps is bounded, whatever number of shuffle partitions the session names."""
    laps = spark.range(60_000).select((F.col("id") % 600).alias("race_id"), F.lit(1).alias("driver_id"),
                                      F.floor(F.col("id") / 600).cast("int").alias("lap"), F.col("id").alias("milliseconds"))
    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
             "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    before = {key: spark.conf.get(key) for key in small}
    for key, value in small.items():
        spark.conf.set(key, value)
    try:
        tasks = analytics.gap_to_leader(laps.repartition("race_id")).select(F.spark_partition_id()).distinct().count()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert tasks > int(spark.conf.get("spark.sql.shuffle.partitions"))
