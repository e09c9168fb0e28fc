"""Table writes: replace, partition overwrite, keyed upsert and column-wise merge.

Tables are Parquet folders.  There is no row-level MERGE for Parquet, so an
upsert is a DataFrame job: the stored rows of the partitions a change set
touches, minus the rows it replaces, plus the change set, written back with
dynamic partition overwrite.  Untouched partitions are neither read nor
rewritten, so a weekly delivery costs the size of its own partitions rather
than the size of the table.

Writes assume one writer per table and are not atomic across partitions.  A
merge is first written whole to a folder beside the table and put in place
from there, because replacing a partition deletes its old files first: if the
job dies in between, the next write to the table puts the merge in place
again, and no stored row is lost.  Until then readers can miss partitions.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, replace
from functools import reduce
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.datasets import race_slice

SUCCESS_MARKER = "_SUCCESS"
SCHEMA_FILE = "_schema.json"
APPLIED_MARKER = "_APPLIED"


@dataclass(frozen=True)
class TableSpec:
    """Where a table lives and how it is laid out.

    ``columns`` is the visible column order.  ``partition`` names the
    partition column; when ``partition_of`` is given, the column is derived
    from each row (a race-id bucket, say), stored only as the folder name
    and hidden from readers.
    """

    path: str
    columns: tuple
    partition: str | None = None
    partition_of: Callable[[DataFrame], Column] | None = None

    @property
    def hidden_partition(self) -> bool:
        return self.partition is not None and self.partition not in self.columns


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def table_exists(spark: SparkSession, spec: TableSpec) -> bool:
    """A table exists once a write has committed to it."""
    return path_exists(spark, f"{spec.path}/{SUCCESS_MARKER}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def save_schema(spark: SparkSession, spec: TableSpec, schema: T.StructType) -> None:
    """Keeps the table's schema next to its data (readers skip ``_`` files).

    A table whose writes held no rows has no data file to take a schema
    from; with this file it still reads back, empty and typed.
    """
    fs, hpath = _fs(spark, f"{spec.path}/{SCHEMA_FILE}")
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(schema.json().encode("utf-8")))
    finally:
        out.close()


def stored_schema(spark: SparkSession, spec: TableSpec) -> T.StructType | None:
    fs, hpath = _fs(spark, f"{spec.path}/{SCHEMA_FILE}")
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return T.StructType.fromJson(json.loads(text))


def read_table(spark: SparkSession, spec: TableSpec, with_partition: bool = False) -> DataFrame:
    """The stored rows in visible column order (plus the hidden partition if asked)."""
    schema = stored_schema(spark, spec)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(spec.path)
    cols = list(spec.columns)
    if with_partition and spec.hidden_partition:
        cols.append(spec.partition)
    return df.select(*cols)


def with_partition_column(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Adds a derived partition column, unless the rows bring it along."""
    if spec.partition_of is not None and spec.partition not in df.columns:
        return df.withColumn(spec.partition, spec.partition_of(df))
    return df


def _layout(df: DataFrame, spec: TableSpec, repartition: bool = True) -> DataFrame:
    """Rows in stored order: visible columns, then a hidden partition column.

    Rows of a natural partition (a season, which grows with the data) are
    range-partitioned on the partition column and then ``race_id``: every
    write task gets a contiguous slice, so each folder receives files from
    few tasks and a large season is still split across several tasks.
    Rows of a derived partition are hashed on it instead.  The number of
    tasks is left to adaptive execution, so a small delivery starts few.
    """
    cols = list(spec.columns) + ([spec.partition] if spec.hidden_partition else [])
    out = df.select(*cols)
    if spec.partition and repartition:
        if spec.partition_of is not None:
            # One task per derived partition (a race-id bucket), or several
            # when it spans very many races; no sampling pass.
            slices = [race_slice(F.col("race_id"))] if "race_id" in spec.columns else []
            return out.repartition(spec.partition, *slices)
        if "race_id" not in spec.columns:
            # Aggregated rows, such as standings: a season fits one task.
            return out.repartition(spec.partition)
        order = [spec.partition] + (["race_id"] if spec.partition != "race_id" else [])
        out = out.repartitionByRange(*order)
    return out


def replace_table(df: DataFrame, spec: TableSpec, repartition: bool = True) -> None:
    """Replaces all rows of the table (static overwrite).

    The plan must not read the table it replaces; snapshot dimensions read
    only their delivery, so this holds for them.  ``repartition=False``
    keeps the rows' current partitioning, for input already hash-partitioned
    on the table's partition value.
    """
    laid_out = _layout(with_partition_column(df, spec), spec, repartition)
    writer = laid_out.write.mode("overwrite")
    if spec.partition:
        writer = writer.partitionBy(spec.partition)
    writer.parquet(spec.path)
    save_schema(df.sparkSession, spec, laid_out.schema)


def overwrite_partitions(df: DataFrame, spec: TableSpec) -> None:
    """Replaces only the partitions present in ``df``; creates the table if missing.

    Uses the writer option for dynamic overwrite on a path write, where
    Spark honours it.  A partition that receives no rows is left alone.
    """
    if not spec.partition:
        raise ValueError("overwrite_partitions needs a partitioned table")
    finish_interrupted_merge(df.sparkSession, spec)
    if not table_exists(df.sparkSession, spec):
        replace_table(df, spec)
        return
    _replace_partitions(_layout(with_partition_column(df, spec), spec), spec)


def _replace_partitions(laid_out: DataFrame, spec: TableSpec) -> None:
    (laid_out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(spec.partition).parquet(spec.path))


def _put_in_place(spark: SparkSession, merge: TableSpec, spec: TableSpec) -> None:
    """Replaces the table's partitions (all rows, if it has none) by those of a written merge."""
    rows = read_table(spark, merge, with_partition=True)
    if spec.partition:
        _replace_partitions(rows, spec)
    else:
        replace_table(rows, spec)


def _write_merge(merged: DataFrame, spec: TableSpec) -> None:
    """Stores rows that were computed from the table itself, by way of a folder beside it."""
    spark = merged.sparkSession
    merge = replace(spec, path=f"{spec.path.rstrip('/')}__merge-{uuid.uuid4().hex}")
    replace_table(merged, merge)
    _put_in_place(spark, merge, spec)
    fs, folder = _fs(spark, merge.path)
    fs.delete(folder, True)


def finish_interrupted_merge(spark: SparkSession, spec: TableSpec) -> None:
    """Puts a merge in place that an earlier job wrote whole but did not finish.

    A merge counts as whole once its schema file, the last to be written,
    exists.  The earlier job's folder is marked as applied and left there.
    """
    fs, table = _fs(spark, spec.path.rstrip("/"))
    if not fs.exists(table.getParent()):
        return
    for entry in fs.listStatus(table.getParent()):
        if not entry.getPath().getName().startswith(f"{table.getName()}__merge-"):
            continue
        merge = replace(spec, path=entry.getPath().toString())
        if (path_exists(spark, f"{merge.path}/{SCHEMA_FILE}")
                and not path_exists(spark, f"{merge.path}/{APPLIED_MARKER}")):
            _put_in_place(spark, merge, spec)
            fs.create(_fs(spark, f"{merge.path}/{APPLIED_MARKER}")[1], True).close()


def _partition_path(spec: TableSpec, value) -> str:
    return f"{spec.path}/{spec.partition}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"


def clear_partitions(spark: SparkSession, spec: TableSpec, values) -> None:
    """Removes all rows of the given partitions by overwriting each with an empty file.

    ``values`` are partition values without characters that folder names escape, such as
    numbers and dates.  A partition that does not exist is left out.
    """
    finish_interrupted_merge(spark, spec)
    if not table_exists(spark, spec):
        return
    stored = stored_schema(spark, spec)
    empty = spark.createDataFrame([], T.StructType([f for f in stored.fields if f.name != spec.partition]))
    for value in values:
        if path_exists(spark, _partition_path(spec, value)):
            empty.write.mode("overwrite").parquet(_partition_path(spec, value))


def restore_partitions(df: DataFrame, spec: TableSpec, values) -> None:
    """Gives the named partitions exactly the rows of ``df``; one without rows there becomes empty.

    ``df`` must hold no rows of other partitions.  A rerun after a failure ends in the same state.
    """
    spark = df.sparkSession
    rows = replace(spec, path=f"{spec.path.rstrip('/')}__restored-{uuid.uuid4().hex}")
    replace_table(df, rows)
    written = read_table(spark, rows, with_partition=True)
    present = {r[0] for r in written.select(spec.partition).distinct().collect()}
    finish_interrupted_merge(spark, spec)
    _replace_partitions(written, spec)
    clear_partitions(spark, spec, [v for v in values if v not in present])
    fs, folder = _fs(spark, rows.path)
    fs.delete(folder, True)


def append_partitioned(df: DataFrame, spec: TableSpec) -> None:
    """Appends rows to the table; creates it if missing."""
    finish_interrupted_merge(df.sparkSession, spec)
    if not table_exists(df.sparkSession, spec):
        replace_table(df, spec)
        return
    writer = _layout(with_partition_column(df, spec), spec).write.mode("append")
    if spec.partition:
        writer = writer.partitionBy(spec.partition)
    writer.parquet(spec.path)


def fail_on_conflicting_keys(df: DataFrame, keys, compare_cols, message: str,
                             cluster=()) -> DataFrame:
    """Collapses verbatim repeats and fails the job on two different rows for one key.

    One window does both: rows are sorted by key and compared with the one
    before.  A row with a new key is kept, and one that differs from its
    key's last row is a conflict, raised inside the plan so the write never
    commits.  Rows with a NULL key part are exempt from the check.
    ``cluster`` names what to group the window by instead of the key, each a
    function of the key, such as its race.  Groups of many keys are much
    cheaper than one group per key, and a write partitioned on leading
    columns of the cluster needs neither a second shuffle nor a second sort.
    """
    columns = list(dict.fromkeys([*keys, *compare_cols]))
    sorted_rows = Window.partitionBy(*(cluster or keys)).orderBy(*[F.col(k) for k in keys])
    # Column by column: a struct of them would double every row that is sorted.
    before = {f"_before_{c}": F.lag(c).over(sorted_rows) for c in columns}
    compared = df.withColumns({**before, "_follows": F.lag(F.lit(True)).over(sorted_rows)})

    def same(names) -> Column:
        return reduce(Column.__and__, [F.col(f"_before_{c}").eqNullSafe(F.col(c)) for c in names])

    keyed = reduce(Column.__and__, [F.col(k).isNotNull() for k in keys])
    keep = (F.when(F.col("_follows").isNull() | ~same(keys), F.lit(True))
            .when(keyed & ~same(columns), F.raise_error(F.lit(message))).otherwise(F.lit(False)))
    return compared.where(keep).select(*df.columns)


def fail_on_duplicate_keys(df: DataFrame, keys, message: str) -> DataFrame:
    """Fails the job if two rows share a non-NULL key."""
    w = Window.partitionBy(*keys)
    keyed = F.lit(True)
    for k in keys:
        keyed = keyed & F.col(k).isNotNull()
    n = F.count(F.lit(1)).over(w)
    checked = F.when(keyed & (n > 1), F.raise_error(F.lit(message))).otherwise(F.lit(True))
    return df.withColumn("_keep", checked).where(F.col("_keep")).drop("_keep")


def cast_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """The columns that a table declares, in its types: 4.5 arrives in an int column as 4.

    Declared columns that ``df`` lacks are left out.
    """
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields
                       if f.name in df.columns])


def _touched_partitions(src: DataFrame, spec: TableSpec) -> DataFrame:
    """The change set's partition values, broadcast: other partitions are never shuffled to be dropped."""
    return F.broadcast(src.select(spec.partition).distinct())


def upsert_plan(spark: SparkSession, df: DataFrame, spec: TableSpec, keys, null_safe: bool = False,
                null_within: str | None = None) -> DataFrame:
    """The rows an upsert writes back: touched partitions' stored rows minus matches, plus ``df``.

    The stored scan is joined to the change set's partition values, so at
    run time Spark prunes it to the touched partitions (dynamic partition
    pruning); nothing else of the table is read.
    """
    src = with_partition_column(df, spec)
    stored = read_table(spark, spec, with_partition=True)
    if spec.partition:
        stored = stored.join(_touched_partitions(src, spec), spec.partition, "left_semi")
    join_keys = list(keys) + ([spec.partition] if spec.partition and spec.partition not in keys
                              else [])
    if null_safe:
        keys_df = src.select(*[F.col(k).alias(f"_k_{k}") for k in join_keys])
        if null_within:
            keys_df = src.select(*[F.col(k).alias(f"_k_{k}") for k in join_keys],
                                 F.col(null_within).alias("_within"))
        cond = [stored[k].eqNullSafe(keys_df[f"_k_{k}"]) for k in join_keys]
        if null_within:
            known = reduce(Column.__and__, [stored[k].isNotNull() for k in keys])
            cond.append(known | stored[null_within].eqNullSafe(keys_df["_within"]))
        kept = stored.join(keys_df, cond, "left_anti")
    else:
        kept = stored.join(src.select(*join_keys), join_keys, "left_anti")
    return kept.unionByName(src.select(*kept.columns))


def upsert_all(spark: SparkSession, df: DataFrame, spec: TableSpec, keys, null_safe: bool = False,
               null_within: str | None = None) -> None:
    """Keyed upsert: matched rows take every source column, new rows are inserted.

    Rows of other keys stay and nothing is deleted.  Keys compare with
    ``=``, so a NULL key never matches and is inserted again on a rerun;
    with ``null_safe`` NULL matches NULL, for keys such as a driver name
    that can be unknown; with ``null_within`` it does so only among rows
    that are equal in that column, a delivery's date for instance.  The
    first write creates the table.  Only the
    partitions present in the change set are read and rewritten.
    """
    finish_interrupted_merge(spark, spec)
    if not table_exists(spark, spec):
        replace_table(with_partition_column(df, spec), spec)
        return
    _write_merge(upsert_plan(spark, df, spec, keys, null_safe, null_within), spec)


def upsert_columns(spark: SparkSession, df: DataFrame, spec: TableSpec, keys, update_cols,
                   now: Column, created: str = "created_date", updated: str = "updated_date",
                   again: str | None = None) -> None:
    """Column-wise merge: a match updates only ``update_cols`` and stamps ``updated``.

    Matched rows keep every other stored column, ``created`` included, and
    get ``updated = now`` even when nothing changed.  New rows get
    ``created = now`` and a NULL ``updated`` -- unless the boolean column
    ``again`` says the change set already folds several merges of that key
    (several deliveries in one micro-batch), in which case ``updated = now``
    too.  Nothing is deleted.  Two change-set rows with one key fail the
    job before anything is written.
    """
    src = fail_on_duplicate_keys(with_partition_column(df, spec), keys,
                                 "two change-set rows share one merge key")
    first_updated = (F.when(F.col(again), now).otherwise(F.lit(None).cast("timestamp"))
                     if again else F.lit(None).cast("timestamp"))
    src = src.withColumns({created: now, updated: first_updated})
    finish_interrupted_merge(spark, spec)
    if not table_exists(spark, spec):
        replace_table(src, spec)
        return
    stored = read_table(spark, spec, with_partition=True)
    if spec.partition:
        stored = stored.join(_touched_partitions(src, spec), spec.partition, "left_semi")
    s = src.alias("s")
    t = stored.alias("t")
    cond = [F.col(f"s.{k}") == F.col(f"t.{k}") for k in keys]
    joined = t.join(s, cond, "full_outer")
    matched = F.col(f"s.{keys[0]}").isNotNull() & F.col(f"t.{keys[0]}").isNotNull()
    in_source = F.col(f"s.{keys[0]}").isNotNull()
    out_cols = []
    all_cols = list(spec.columns) + ([spec.partition] if spec.hidden_partition else [])
    for c in all_cols:
        if c == updated:
            expr = F.when(matched, now).when(in_source, F.col(f"s.{c}")) \
                .otherwise(F.col(f"t.{c}"))
        elif c in update_cols:
            expr = F.when(in_source, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}"))
        else:
            expr = F.when(F.col(f"t.{keys[0]}").isNotNull(), F.col(f"t.{c}")) \
                .otherwise(F.col(f"s.{c}"))
        out_cols.append(expr.alias(c))
    _write_merge(joined.select(*out_cols), spec)
