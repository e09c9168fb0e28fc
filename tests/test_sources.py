"""Deliveries written as the raw files (CSV, JSON lines, multi-line JSON) read back exactly."""

import datetime

import pytest
from pyspark.sql import functions as F

from pitwall.datasets import DATASETS
from pitwall.session import new_run_folder
from pitwall.sources import files
from pitwall.sources.files import read_dated_batch, read_json_lines, write_delivery
from pitwall.sources.raw import DeliveryFiles, delivery_dates, read_delivery, read_raw

from conftest import raw_dir

DATE = "2021-03-28"


def same_values(got, want):
    assert got.columns == want.columns
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


@pytest.mark.parametrize("name", sorted(DATASETS))
def test_a_delivery_written_as_files_reads_back(spark, data_root, name):
    raw, root = raw_dir(data_root, "sf0.001"), new_run_folder(spark, "files")
    for date in ("2021-03-21", DATE):
        write_delivery(read_delivery(spark, raw, name, date), root, name, date)
    same_values(read_dated_batch(spark, root, name, DATE), read_delivery(spark, raw, name, DATE))
    both = read_raw(spark, raw, name).where(F.col("file_date") <= DATE)
    same_values(read_raw(spark, DeliveryFiles(root), name), both)
    assert delivery_dates(spark, DeliveryFiles(root)) == ["2021-03-21", DATE]


# Made-up values that a careless file format would change.
ODD_TEXTS = [None, "", " ", "\\N", " outer blanks\t", 'a "quoted" word', '"', '""', "two\nlines", "a\r\nb\rc", "x,y;z",
             "\\", '\\"', "naïve Ünïcode 名", "#comment", "null", "[", "{}", "'", "\u2028"]


@pytest.mark.parametrize("name", sorted(DATASETS))
def test_odd_values_survive(spark, name):
    schema, texts = DATASETS[name].raw_schema, ODD_TEXTS

    def value(field, i):
        if field.dataType.typeName() == "struct":
            return None if i % 5 == 0 else (texts[i], texts[-i])
        if field.dataType.typeName() == "string":
            return texts[i]
        if field.dataType.typeName() == "date":
            return None if i % 3 else datetime.date(1950, 1, 1 + i)
        return None if i % 4 == 0 else i * (0.1 if field.dataType.typeName() == "double" else 1)

    rows = spark.createDataFrame([tuple(value(f, i) for f in schema.fields) for i in range(1, len(texts))], schema)
    root = new_run_folder(spark, "odd-files")
    write_delivery(rows, root, name, DATE)
    write_delivery(rows.limit(0), root, name, "2021-04-18")
    same_values(read_dated_batch(spark, root, name, DATE).drop("file_date"), rows)
    assert read_dated_batch(spark, root, name, "2021-04-18").count() == 0


def test_long_documents_are_cut(spark, monkeypatch):
    monkeypatch.setattr(files, "ROWS_PER_DOCUMENT", 7)
    rows = spark.range(100).selectExpr("id raceId", "id driverId", "1 stop", "2 lap", "'a' time", "'b' duration",
                                       "3 milliseconds")
    root = new_run_folder(spark, "documents")
    write_delivery(rows, root, "pit_stops", DATE)
    got = read_dated_batch(spark, root, "pit_stops", DATE)
    assert sorted(r.raceId for r in got.collect()) == list(range(100))
    assert len(got.inputFiles()) > 10


def test_json_type_mismatch_nulls_only_that_field(spark, tmp_path):
    # Made-up delivery lines: a quoted number and the unknown marker in int fields.
    path = tmp_path / "results.json"
    path.write_text('{"resultId": 1, "raceId": "7", "grid": "\\\\N", "points": 4.5}\n'
                    '{"resultId": 2, "raceId": 7, "grid": 3, "points": 10}\n')
    df = read_json_lines(spark, str(path), DATASETS["results"].raw_schema)
    got = sorted((r.resultId, r.raceId, r.grid, r.points) for r in df.collect())
    assert got == [(1, None, None, 4.5), (2, 7, 3, 10.0)]


def test_lap_files_take_less_room_than_their_text(spark):
    rows = spark.range(5000).selectExpr("id raceId", "1L driverId", "2 lap", "3 position", "'1:30.000' time", "90000 milliseconds")
    root = new_run_folder(spark, "compressed")
    write_delivery(rows, root, "lap_times", DATE)
    stored = read_dated_batch(spark, root, "lap_times", DATE)
    size = spark.read.format("binaryFile").load(f"{root}/{DATE}/lap_times").selectExpr("sum(length)").first()[0]
    text = rows.selectExpr("sum(length(concat_ws(',', *)) + 1)").first()[0]
    assert size < text / 2
    same_values(stored.drop("file_date"), rows)
