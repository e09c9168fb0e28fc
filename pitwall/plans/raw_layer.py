"""The raw layer as queryable tables over the delivered files, which stay in place untouched.

Each dataset has one catalog table over its files of all deliveries, and a view on it that adds
``file_date``, the name of the folder that a row's file lies in.  New deliveries appear as they land.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.datasets import DATASETS
from pitwall.functions.columns import UNKNOWN
from pitwall.sources import catalog
from pitwall.sources.files import DATE, delivery_path


def register_raw_layer(spark: SparkSession, db: str, root: str) -> None:
    """Registers the eight raw tables in ``db``; doing so again replaces their definitions only."""
    catalog.create_layer(spark, db)
    for name, spec in DATASETS.items():
        files, path = f"{db}.{name}_files", delivery_path(root, "*", name)
        if spec.file_format == "csv":
            catalog.external_table_csv(spark, files, spec.raw_schema, path, spec.file_options.get("header") == "true")
        else:
            catalog.external_table_json(spark, files, spec.raw_schema, path,
                                        spec.file_options.get("multiLine") == "true")
        catalog.persistent_view(
            spark, f"{db}.{name}", f"SELECT *, regexp_extract(_metadata.file_path, '^.*/({DATE})/', 1) AS file_date "
                                   f"FROM {catalog.quote(files)}")


def _values(schema: T.StructType, prefix: str = "") -> list[tuple[str, bool]]:
    """Names of all plain values, those inside structs included, and whether each is text."""
    found = []
    for f in schema.fields:
        if isinstance(f.dataType, T.StructType):
            found += _values(f.dataType, f"{prefix}{f.name}.")
        else:
            found.append((prefix + f.name, isinstance(f.dataType, T.StringType)))
    return found


def profile_table(table: DataFrame, name: str) -> DataFrame:
    """Per delivery and column: rows, filled values, unknown-value markers and characters, in one pass."""
    columns = []
    for column, text in _values(table.drop("file_date").schema):
        value, none = F.col(column), F.lit(0).cast("bigint")
        columns.append(F.struct(
            F.lit(column).alias("column_name"), F.count(value).alias("filled"),
            (F.count_if(value == UNKNOWN) if text else none).alias("placeholders"),
            (F.coalesce(F.sum(F.length(value)), none) if text else none).alias("chars")))
    return (table.groupBy("file_date").agg(F.count(F.lit(1)).alias("rows"), F.array(*columns).alias("columns"))
            .select(F.lit(name).alias("table_name"), "file_date", "rows", F.inline("columns"))
            .select("table_name", "file_date", "column_name", "rows", "filled", "placeholders", "chars"))


def profile_raw_layer(spark: SparkSession, db: str) -> DataFrame:
    """The profile of every registered raw table."""
    return reduce(DataFrame.unionByName, [profile_table(spark.table(f"{db}.{n}"), n) for n in DATASETS])
