"""Layers, tables and views in the Spark catalog.

Each layer (processed, presentation) is a catalog database whose tables are
Parquet folders under the warehouse root.  Tables are written by path and
registered afterwards, so writes can use dynamic partition overwrite.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pitwall.sources.files import EXACT_CSV


def quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_layer(spark: SparkSession, db: str, location: str | None = None) -> None:
    """Creates a layer's database if missing."""
    loc = f" LOCATION {sql_string(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(db)}{loc}")


def reset_layer(spark: SparkSession, db: str, location: str | None = None) -> None:
    """Drops a layer's database with all its table entries, then creates it again.

    Tables are external, so their files stay where they are; a rebuild
    writes into new folders.
    """
    spark.sql(f"DROP DATABASE IF EXISTS {quote(db)} CASCADE")
    create_layer(spark, db, location)


def create_typed_table(spark: SparkSession, name: str, schema: T.StructType, location: str,
                       partition: str | None = None) -> None:
    """An empty Parquet table whose declared types govern later writes."""
    _create_table(spark, name, location, schema, partition)


_CREATE_LOCK = threading.Lock()
_TRACK_PARTITIONS = "spark.sql.hive.manageFilesourcePartitions"


def _create_table(spark: SparkSession, name: str, path: str, schema: T.StructType | None,
                  partition: str | None) -> None:
    """Creates the table without catalog-tracked partitions, so later path writes are found by listing."""
    cols = ""
    if schema is not None:
        cols = " (" + ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields) + ")"
    part = f" PARTITIONED BY (`{partition}`)" if schema is not None and partition else ""
    with _CREATE_LOCK:
        before = spark.conf.get(_TRACK_PARTITIONS, "true")
        spark.conf.set(_TRACK_PARTITIONS, "false")
        try:
            spark.sql(f"CREATE TABLE IF NOT EXISTS {quote(name)}{cols} USING parquet{part} "
                      f"LOCATION {sql_string(path)}")
        finally:
            spark.conf.set(_TRACK_PARTITIONS, before)


def register_table(spark: SparkSession, name: str, path: str,
                   schema: T.StructType | None = None, partition: str | None = None) -> None:
    """Registers (or refreshes) a catalog table over a Parquet folder.

    The table is created without catalog-tracked partitions, so partitions
    that later path writes add are found by listing the folder; a refresh
    after each write is all it needs.  With ``schema`` the table is declared
    with it, so a table without data files yet registers too.
    """
    if not spark.catalog.tableExists(name):
        _create_table(spark, name, path, schema, partition)
    spark.catalog.refreshTable(name)


def persistent_view(spark: SparkSession, name: str, query: str) -> None:
    """Publishes a query as a catalog view; it may refer to catalog tables only."""
    spark.sql(f"CREATE OR REPLACE VIEW {quote(name)} AS {query}")


def describe_object(spark: SparkSession, name: str, database: bool = False) -> DataFrame:
    """A table's or database's metadata as rows."""
    if database:
        return spark.sql(f"DESCRIBE DATABASE EXTENDED {quote(name)}")
    return spark.sql(f"DESCRIBE TABLE EXTENDED {quote(name)}")


def external_table_csv(spark: SparkSession, name: str, schema: T.StructType, path: str,
                       header: bool) -> DataFrame:
    """Drops and re-registers a schema-on-read table over CSV files; the path may be a pattern."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    options = ", ".join(f"{k} {sql_string(v)}" for k, v in EXACT_CSV.items())
    spark.sql(f"DROP TABLE IF EXISTS {quote(name)}")
    spark.sql(f"CREATE TABLE {quote(name)} ({cols}) USING csv "
              f"OPTIONS (path {sql_string(path)}, header '{str(header).lower()}', {options})")
    return spark.table(name)


def external_table_json(spark: SparkSession, name: str, schema: T.StructType, path: str,
                        multiline: bool = False) -> DataFrame:
    """Drops and re-registers a schema-on-read table over JSON files; the path may be a pattern."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"DROP TABLE IF EXISTS {quote(name)}")
    spark.sql(f"CREATE TABLE {quote(name)} ({cols}) USING json "
              f"OPTIONS (path {sql_string(path)}, multiLine '{str(multiline).lower()}')")
    return spark.table(name)
