"""Previews of deliveries on hand-written rows and against what loads really do."""

from pyspark.sql import functions as F

from pitwall.datasets import DATASETS
from pitwall.plans import ingest, jobs, preview
from pitwall.plans.warehouse import Warehouse
from pitwall.session import new_run_folder
from pitwall.sources.raw import delivery_dates

from conftest import raw_dir


def test_counts_by_what_becomes_of_each_key(spark):
    # Made-up teams: 1 stays, 2 is renamed, 3 leaves, 4 is new; NULL equals NULL.
    columns = DATASETS["constructors"].out_columns
    frame = lambda rows, date: spark.createDataFrame(rows, "constructor_id long, name string").select(
        *[F.col(c) if c in ("constructor_id", "name") else F.lit(date if c == "file_date" else None).cast("string").alias(c)
          for c in columns])
    stored, sent = frame([(1, None), (2, "a"), (3, "b")], "x"), frame([(1, None), (2, "A"), (4, "c")], "y")
    row = preview.preview_table("constructors", stored, sent, "y").first()
    assert tuple(row) == ("y", "constructors", 1, 1, 1, 1)
    assert tuple(preview.preview_table("constructors", None, sent, "y").first())[2:] == (3, 0, 0, 0)


def test_previews_foretell_row_counts_and_write_nothing(spark, data_root):
    raw = raw_dir(data_root, "sf0.001")
    dates = delivery_dates(spark, raw)[:2]
    wh = Warehouse.fresh(spark, new_run_folder(spark, "preview"))
    expected = {(r.file_date, r.table_name): tuple(r)[2:] for r in jobs.preview_delivery(spark, raw).collect()}
    counts = dict.fromkeys(DATASETS, 0)
    for date in dates:
        seen = preview.preview_delivery(spark, wh, raw, date).collect()
        assert {r.table_name: wh.read(r.table_name).count() if wh.exists(r.table_name) else 0 for r in seen} == counts
        assert {r.table_name: tuple(r)[2:] for r in seen} == {n: expected[date, n] for n in DATASETS}
        stored = {r.table_name: r.stored for r in ingest.ingest_batch(spark, wh, raw, date, "test").collect()}
        counts = {r.table_name: counts[r.table_name] + r.inserted - r.removed for r in seen}
        assert stored == counts


def test_previews_read_earlier_rows_of_the_sent_races_only(spark):
    earlier = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (3, "d")], "raceId long, v string")
    sent = spark.createDataFrame([(2,), (2,), (4,)], "raceId long")
    kept = preview.of_sent_races(earlier, "raceId", sent)
    assert sorted(r.v for r in kept.collect()) == ["b", "c"]
    assert "BroadcastHashJoin" in kept._jdf.queryExecution().sparkPlan().toString()
