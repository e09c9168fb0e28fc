"""Typed readers for deliveries that arrive as files under ``raw/<file_date>/``.

Schemas are always declared, never inferred.  Spark's permissive parse
rules apply: a value of the wrong type nulls that field only, ``\\N``
becomes NULL in a numeric column and stays text in a string column, and CSV
binds columns by position.  In CSV an empty field is NULL and ``""`` is empty
text; quotes are doubled, and quoted text may hold line breaks, so a file is
read by one task and large tables arrive as folders of many files.

``write_delivery`` writes these files, so that every value reads back unchanged.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.datasets import DATASETS

DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


#: Documents of multi-line JSON hold so many rows at most.
ROWS_PER_DOCUMENT = 20_000

#: Blanks around a value are part of it, and quotes inside a value are doubled.
WRITE_CSV = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

#: Files that are read by one task anyway are compressed; JSON lines stay plain, so that tasks can share a file.
COMPRESSED = {"compression": "gzip"}

#: Readers take an empty field for the null value and quoted nothing for empty text, if the two differ.
EXACT_CSV = {**WRITE_CSV, "multiLine": "true", "nullValue": "\x00NULL\x00"}


def read_csv_header(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Typed CSV scan that skips the header line."""
    return spark.read.schema(schema).options(header="true", **EXACT_CSV).csv(path)


def read_csv_folder(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """A folder of headerless CSV files as one table."""
    return spark.read.schema(schema).options(header="false", **EXACT_CSV).csv(folder)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """One JSON object per line; the schema may hold structs."""
    return spark.read.schema(schema).json(path)


def read_json_multiline(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON documents, each an array of objects that spans many lines: one file or a folder of them.

    A document is read by one task, so scale comes from many files.
    """
    return spark.read.schema(schema).option("multiLine", "true").json(path)


def delivery_path(root: str, file_date: str, name: str) -> str:
    return f"{root.rstrip('/')}/{file_date}/{DATASETS[name].file_name}"


def read_dated_batch(spark: SparkSession, root: str, name: str, file_date: str) -> DataFrame:
    """Reads only the named delivery of one dataset from ``root/<file_date>/``.

    The result has the raw table's columns: the declared file schema plus
    ``file_date``, so the ingest jobs treat file and table deliveries alike.
    """
    return _read_files(spark, delivery_path(root, file_date, name), name).withColumn(
        "file_date", F.lit(file_date))


def read_all_batches(spark: SparkSession, root: str, name: str) -> DataFrame:
    """All deliveries of one dataset below ``root``; ``file_date`` is the folder each row lies in."""
    rows = _read_files(spark, delivery_path(root, "*", name), name)
    return rows.withColumn("file_date", file_date_from_path())


def batch_dates(spark: SparkSession, root: str) -> list[str]:
    """Names of the delivery folders below ``root``, in order."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    entries = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    names = [e.getPath().getName() for e in entries if e.isDirectory()]
    return sorted(n for n in names if re.fullmatch(DATE, n))


def _read_files(spark: SparkSession, path: str, name: str) -> DataFrame:
    spec = DATASETS[name]
    schema = spec.raw_schema
    if spec.file_format == "csv" and spec.file_options.get("header") == "true":
        return read_csv_header(spark, path, schema)
    if spec.file_format == "csv":
        return read_csv_folder(spark, path, schema)
    if spec.file_options.get("multiLine") == "true":
        return read_json_multiline(spark, path, schema)
    return read_json_lines(spark, path, schema)


def write_delivery(rows: DataFrame, root: str, name: str, file_date: str) -> None:
    """Writes one delivery of a dataset as raw files into ``root/<file_date>/``, in its declared format.

    Every value reads back unchanged, NULL and empty text included.  Where a delivery names a single
    file, a folder of that name holds its parts.
    """
    spec, path = DATASETS[name], delivery_path(root, file_date, name)
    rows = rows.select(*spec.raw_schema.names)
    if spec.file_format == "csv":
        rows.write.options(header=spec.file_options.get("header", "false"), **WRITE_CSV, **COMPRESSED).csv(path)
    elif spec.file_options.get("multiLine") == "true":
        document = F.floor(F.monotonically_increasing_id() / ROWS_PER_DOCUMENT).alias("document")
        text = F.to_json(F.struct(*rows.columns), {"pretty": "true"})
        documents = (rows.select(document, text.alias("row")).groupBy("document")
                     .agg(F.concat(F.lit("[\n"), F.array_join(F.collect_list("row"), ",\n"), F.lit("\n]")).alias("value")))
        # A file per document: a second array in a file would not be read.
        documents.select("value").write.options(maxRecordsPerFile=1, **COMPRESSED).text(path)
    else:
        rows.write.json(path)


def file_date_from_path() -> F.Column:
    """The delivery date of a row read from ``.../<file_date>/...``: the innermost such folder's name."""
    return F.regexp_extract(F.col("_metadata.file_path"), f"^.*/({DATE})/", 1)
