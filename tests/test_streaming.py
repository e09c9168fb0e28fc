"""Streams end in the weekly jobs' state, across stops, restarts and replayed batches."""

import uuid

import pytest
from pyspark.sql import functions as F

from pitwall.operators.writes import read_table
from pitwall.plans import current, jobs
from pitwall.plans.warehouse import Warehouse
from pitwall.session import new_run_folder
from pitwall.sources.files import write_delivery
from pitwall.sources.raw import delivery_dates, raw_tables, read_delivery, read_raw
from pitwall.streaming import deliveries, live

from conftest import raw_dir, rows_of, same_rows


def _land(spark, raw, landing, name, dates):
    """Lands each delivery of ``name`` as its own file, in date order."""
    for d in dates:
        (read_raw(spark, raw, name).where(F.col("file_date") == d).coalesce(1)
         .write.mode("overwrite").parquet(f"{landing}/{name}-{d}"))


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _same(a, b, drop=("ingestion_date", "created_date", "updated_date", "data_source")):
    a = a.drop(*[c for c in drop if c in a.columns])
    b = b.drop(*[c for c in drop if c in b.columns]).select(*a.columns)
    assert same_rows(rows_of(a.collect()), rows_of(b.collect()))


@pytest.mark.parametrize("name", ["results", "lap_times"])
def test_fact_stream_survives_a_restart(spark, data_root, name):
    raw = raw_dir(data_root, "sf0.001")
    dates = delivery_dates(spark, raw, [name])
    wh = Warehouse.fresh(spark, new_run_folder(spark, "stream-test"))
    landing = f"{wh.root}/landing"
    ckpt = f"{wh.root}/ckpt"
    # First run sees two deliveries, one per micro-batch; then it stops.
    _land(spark, raw, landing, name, dates[:2])
    _run(deliveries.start_fact_stream(spark, wh, name, landing, ckpt, "test", max_files=1))
    # The rest lands while the stream is down; the restart picks up only new files.
    _land(spark, raw, landing, name, dates[2:])
    _run(deliveries.start_fact_stream(spark, wh, name, landing, ckpt, "test"))
    _same(wh.read(name), current.processed(name, read_raw(spark, raw, name)))


def test_replayed_micro_batch_changes_nothing(spark, data_root):
    raw = raw_dir(data_root, "sf0.001")
    wh = Warehouse.fresh(spark, new_run_folder(spark, "stream-replay"))
    batch = read_raw(spark, raw, "results")
    deliveries.apply_fact_batch(spark, wh, "results", batch, "test")
    once = wh.read("results").drop("ingestion_date").collect()
    deliveries.apply_fact_batch(spark, wh, "results", batch, "test")
    assert same_rows(rows_of(wh.read("results").drop("ingestion_date").collect()), rows_of(once))


def test_marts_from_the_results_stream(spark, data_root):
    raw = raw_dir(data_root, "sf0.001")
    dates = delivery_dates(spark, raw, ["results"])
    wh = Warehouse.fresh(spark, new_run_folder(spark, "stream-marts"))
    landing = f"{wh.root}/landing"
    _land(spark, raw, landing, "results", dates)
    outputs = ("race_results", "driver_standings", "calculated_race_results")
    _run(deliveries.start_results_stream(spark, wh, raw, landing, f"{wh.root}/ckpt", "test",
                                         outputs=outputs, max_files=2))
    tables = raw_tables(spark, raw)
    _same(wh.read("race_results"), current.race_results_state(tables))
    scored = current.scored_state(tables)
    stored = wh.read("calculated_race_results")
    _same(stored.withColumn("u", F.col("updated_date").isNotNull()),
          scored.withColumn("u", F.col("updated_date").isNotNull()))


def test_live_running_order_with_late_and_repeated_rows(spark):
    root = new_run_folder(spark, "live-test")
    # Made-up lap rows: a repeat, a late lap and a corrected lap in a later delivery.
    rows = [(1, 7, 1, 3, "1:40.000", 100000, "2021-03-21"),
            (1, 7, 1, 3, "1:40.000", 100000, "2021-03-21"),
            (1, 7, 2, 2, "1:30.000", 90000, "2021-03-21"),
            (1, 7, 4, 1, "1:31.000", 91000, "2021-03-28"),
            (1, 7, 2, 1, "1:29.000", 89000, "2021-03-28"),
            (1, 8, 1, 1, "1:35.000", None, "2021-03-21")]
    schema = "raceId bigint, driverId bigint, lap int, position int, time string, " \
             "milliseconds int, file_date string"
    df = spark.createDataFrame(rows, schema)
    for i, d in enumerate(["2021-03-21", "2021-03-28"]):
        df.where(F.col("file_date") == d).coalesce(1).write.parquet(f"{root}/landing/f{i}")
    out = f"{root}/{uuid.uuid4().hex}"
    _run(live.start_running_order(spark, f"{root}/landing", out, f"{root}/ckpt", max_files=1))
    got = sorted(tuple(r) for r in
                 read_table(spark, live.tally_spec(out, live.RUNNING_ORDER_SCHEMA)).collect())
    assert got == [(1, 7, 4, 1, 280000, 3), (1, 8, 1, 1, None, 1)]


def test_stream_over_raw_delivery_files(spark, data_root):
    raw = raw_dir(data_root, "sf0.001")
    dates = delivery_dates(spark, raw, ["qualifying"])
    wh = Warehouse.fresh(spark, new_run_folder(spark, "stream-files"))
    landing = f"{wh.root}/raw"
    for d in dates[:2]:
        write_delivery(read_delivery(spark, raw, "qualifying", d), landing, "qualifying", d)
    ckpt = f"{wh.root}/ckpt"
    _run(deliveries.start_fact_stream(spark, wh, "qualifying", landing, ckpt, "test",
                                      raw_files=True))
    for d in dates[2:]:
        write_delivery(read_delivery(spark, raw, "qualifying", d), landing, "qualifying", d)
    _run(deliveries.start_fact_stream(spark, wh, "qualifying", landing, ckpt, "test",
                                      raw_files=True))
    _same(wh.read("qualifying"), current.processed("qualifying", read_raw(spark, raw,
                                                                           "qualifying")))


def test_live_pit_stop_counts_with_late_and_corrected_stops(spark):
    root = new_run_folder(spark, "live-pits")
    # Made-up pit rows: a repeat, a late stop and a stop corrected by a later delivery.
    rows = [(3, 9, 1, 12, "14:01:00", "22.100", 22100, "2021-03-21"),
            (3, 9, 1, 12, "14:01:00", "22.100", 22100, "2021-03-21"),
            (3, 9, 2, 30, "14:30:00", "21.000", 21000, "2021-03-21"),
            (3, 9, 2, 31, "14:31:00", "20.500", 20500, "2021-03-28"),
            (3, 9, 3, 45, "14:50:00", "\\N", None, "2021-03-28")]
    schema = ("raceId bigint, driverId bigint, stop int, lap int, time string, "
              "duration string, milliseconds int, file_date string")
    df = spark.createDataFrame(rows, schema)
    for i, d in enumerate(["2021-03-21", "2021-03-28"]):
        df.where(F.col("file_date") == d).coalesce(1).write.parquet(f"{root}/landing/f{i}")
    out = f"{root}/{uuid.uuid4().hex}"
    _run(live.start_pit_stop_counts(spark, f"{root}/landing", out, f"{root}/ckpt", max_files=1))
    got = [tuple(r) for r in
           read_table(spark, live.tally_spec(out, live.PIT_COUNTS_SCHEMA)).collect()]
    assert got == [(3, 9, 3, 42600, 45)]


@pytest.fixture(scope="module")
def table_folders(spark, data_root):
    """The raw tables as folders of several files, as large tables are stored."""
    folder = new_run_folder(spark, "table-folders")
    for name, table in raw_tables(spark, raw_dir(data_root, "sf0.001")).items():
        table.repartition(2).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [
    "live_pit_stop_counts",
    "live_running_order",
    "stream_calculated_race_results",
    "stream_constructor_standings",
    "stream_ingest_lap_times",
    "stream_driver_standings",
    "stream_ingest_pit_stops",
    "stream_ingest_qualifying",
    "stream_ingest_results",
    "stream_race_results",
])
def test_streams_read_tables_of_several_files(spark, data_root, table_folders, job):
    run = getattr(jobs, job)
    _same(run(spark, table_folders), run(spark, raw_dir(data_root, "sf0.001")))
