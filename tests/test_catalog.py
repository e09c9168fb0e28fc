"""Layers, external tables, typed tables, views and metadata in the catalog."""

import uuid

from pyspark.sql import functions as F

from pitwall.datasets import DATASETS
from pitwall.sources import catalog
from pitwall.sources.raw import read_delivery

from conftest import raw_dir


def test_external_tables_over_csv_and_json(spark, data_root, tmp_path):
    raw = raw_dir(data_root, "sf0.001")
    circuits = read_delivery(spark, raw, "circuits", "2021-03-21").drop("file_date")
    circuits.coalesce(1).write.option("header", "true").csv(str(tmp_path / "circuits"))
    db = f"raw_{uuid.uuid4().hex[:8]}"
    catalog.create_layer(spark, db)
    t = catalog.external_table_csv(spark, f"{db}.circuits", DATASETS["circuits"].raw_schema,
                                   str(tmp_path / "circuits"), header=True)
    assert sorted(map(tuple, t.collect())) == sorted(map(tuple, circuits.collect()))
    drivers = read_delivery(spark, raw, "drivers", "2021-03-21").drop("file_date")
    drivers.coalesce(1).write.json(str(tmp_path / "drivers"))
    d = catalog.external_table_json(spark, f"{db}.drivers", DATASETS["drivers"].raw_schema,
                                    str(tmp_path / "drivers"))
    assert d.count() == drivers.count()
    assert d.where(F.col("name.surname").isNull()).count() == \
        drivers.where(F.col("name.surname").isNull()).count()


def test_typed_table_view_and_describe(spark, tmp_path):
    db = f"pres_{uuid.uuid4().hex[:8]}"
    catalog.create_layer(spark, db, str(tmp_path / "db"))
    schema = spark.createDataFrame([], "race_year int, driver_name string, points int").schema
    catalog.create_typed_table(spark, f"{db}.scored", schema, str(tmp_path / "scored"),
                               partition="race_year")
    spark.createDataFrame([("A", 10, 2020), ("B", 9, 2021)],
                          "driver_name string, points int, race_year int") \
        .write.insertInto(f"{db}.scored")
    catalog.persistent_view(spark, f"{db}.best",
                            f"SELECT driver_name FROM {db}.scored WHERE points >= 10")
    assert [r.driver_name for r in spark.table(f"{db}.best").collect()] == ["A"]
    described = {r[0] for r in catalog.describe_object(spark, f"{db}.scored").collect()}
    assert {"race_year", "driver_name", "points"} <= described
    assert catalog.describe_object(spark, db, database=True).count() > 0
