"""Streaming loads: keep the processed and presentation tables current as deliveries land.

Each stream reads a landing folder with the file source (schema declared,
``file_date`` carried by the rows), remembers the files it consumed in its
checkpoint, and applies every micro-batch with ``foreachBatch``:

* A micro-batch may hold several deliveries.  Each delivery is deduplicated
  on its own, exactly as the weekly load does, and then the latest delivery
  wins per key, which is what applying them one by one in date order gives.
* The write is the same keyed upsert as the weekly load.  An upsert of the
  same rows is idempotent, so a micro-batch replayed after a failure (the
  write committed, the checkpoint not yet) changes nothing but run times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall.datasets import DATASETS
from pitwall.functions.columns import run_time
from pitwall.operators.dedupe import latest_per_key
from pitwall.operators.writes import upsert_all, upsert_columns
from pitwall.plans import current, marts
from pitwall.plans.ingest import shape_delivery
from pitwall.plans.warehouse import Warehouse
from pitwall.sources.files import EXACT_CSV, file_date_from_path
from pitwall.sources.raw import read_raw


def read_landing(spark: SparkSession, landing: str, name: str,
                 glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """A stream of one dataset's delivery rows from Parquet files landing in ``landing``.

    Files may land directly in the folder or in subfolders (one per
    delivery, say); ``glob`` narrows the files to one dataset's.
    """
    reader = (spark.readStream.schema(DATASETS[name].raw_table_schema)
              .option("recursiveFileLookup", "true"))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def read_landing_files(spark: SparkSession, root: str, name: str,
                       max_files: int | None = None) -> DataFrame:
    """A stream of one dataset's deliveries landing as raw files under ``root/<file_date>/``.

    Each delivery folder holds the dataset's file (``results.json``,
    ``circuits.csv``, ...) or folder of files (``lap_times/``,
    ``qualifying/``) in its declared format; new delivery folders are
    picked up as they appear.  ``file_date`` is the delivery folder's name,
    read from each row's file path.
    """
    spec = DATASETS[name]
    reader = spark.readStream.schema(spec.raw_schema).format(spec.file_format)
    for key, value in {**(EXACT_CSV if spec.file_format == "csv" else {}), **spec.file_options}.items():
        reader = reader.option(key, value)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    pattern = spec.file_name if "." in spec.file_name else f"{spec.file_name}/*"
    stream = reader.load(f"{root.rstrip('/')}/*/{pattern}")
    return stream.withColumn("file_date", file_date_from_path()).drop("_metadata")


def fact_batch_rows(name: str, batch: DataFrame, data_source: str, now) -> DataFrame:
    """Processed rows of one micro-batch: per-delivery dedupe, then the latest delivery per key."""
    shaped = shape_delivery(name, batch, data_source, now)
    return latest_per_key(shaped, list(DATASETS[name].keys))


def apply_fact_batch(spark: SparkSession, wh: Warehouse, name: str, batch: DataFrame,
                     data_source: str) -> None:
    rows = fact_batch_rows(name, batch, data_source, run_time())
    upsert_all(spark, rows, wh.spec(name), list(DATASETS[name].keys))
    wh.register(name)


def _start(stream: DataFrame, apply, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="1 minute")
    return writer.start()


def start_fact_stream(spark: SparkSession, wh: Warehouse, name: str, landing: str,
                      checkpoint: str, data_source: str, glob: str | None = None,
                      max_files: int | None = None, available_now: bool = True,
                      raw_files: bool = False) -> StreamingQuery:
    """Keeps processed ``name`` (a fact) current from deliveries landing in ``landing``.

    Deliveries land as Parquet files carrying ``file_date``, or with
    ``raw_files`` as the raw CSV/JSON files in ``landing/<file_date>/``.
    """
    wh.create_layers()

    def apply(batch: DataFrame, epoch_id: int) -> None:
        apply_fact_batch(spark, wh, name, batch, data_source)

    stream = (read_landing_files(spark, landing, name, max_files) if raw_files
              else read_landing(spark, landing, name, glob, max_files))
    return _start(stream, apply, checkpoint, available_now)


def race_results_batch_rows(spark: SparkSession, raw_dir: str, batch: DataFrame,
                            data_source: str, now) -> DataFrame:
    """Denormalised rows of a micro-batch's results, each delivery with its own snapshots.

    Within the batch, the latest delivery that sent a (race, driver name)
    pair supplies all of that pair's rows, as in-order upserts would.
    """
    dims = {n: read_raw(spark, raw_dir, n).join(
        F.broadcast(batch.select("file_date").distinct()), "file_date", "left_semi")
        for n in ("circuits", "races", "drivers", "constructors")}
    dims["results"] = batch
    rows = current.race_results_by_delivery(dims, data_source, now)
    pair = Window.partitionBy("race_id", "driver_name",
                              F.when(F.col("driver_name").isNull(), F.col("file_date")))
    return (rows.withColumn("_last", F.max("file_date").over(pair))
            .where(F.col("file_date") == F.col("_last")).drop("_last"))


def scored_batch_rows(spark: SparkSession, raw_dir: str, batch: DataFrame, data_source: str,
                      now) -> DataFrame:
    """The scoring change set of a micro-batch, merged across its deliveries.

    Per (driver, race): season, team and name of the earliest delivery,
    position and points of the latest, and whether more than one delivery
    of the batch scored it (then the row counts as updated).
    """
    dims = {n: read_raw(spark, raw_dir, n).join(
        F.broadcast(batch.select("file_date").distinct()), "file_date", "left_semi")
        for n in ("circuits", "races", "drivers", "constructors")}
    dims["results"] = batch
    state = current.scored_state(dims, data_source, now)
    return state.withColumn("_again", F.col("updated_date").isNotNull()) \
        .drop("created_date", "updated_date")


def start_results_stream(spark: SparkSession, wh: Warehouse, raw_dir: str, landing: str,
                         checkpoint: str, data_source: str, outputs=("results",),
                         glob: str | None = None, max_files: int | None = None,
                         available_now: bool = True, raw_files: bool = False) -> StreamingQuery:
    """Keeps results and the marts built on them current from landing results deliveries.

    ``outputs`` picks the tables to maintain: ``results``, ``race_results``,
    ``driver_standings``, ``constructor_standings`` (both recompute the
    seasons the micro-batch touched, after race_results) and
    ``calculated_race_results`` (column-wise merge).  Dimension snapshots
    are read from the raw tables in ``raw_dir`` for each delivery.  With
    ``raw_files`` the results land as raw JSON files in ``landing/<file_date>/``.
    """
    wh.create_layers()
    outputs = set(outputs)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        now = run_time()
        batch = batch.persist()
        try:
            if "results" in outputs:
                apply_fact_batch(spark, wh, "results", batch, data_source)
            if outputs & {"race_results", "driver_standings", "constructor_standings"}:
                # Joined once: the upsert and the list of seasons read the same rows.
                rows = race_results_batch_rows(spark, raw_dir, batch, data_source, now).persist()
                marts.upsert_race_results(spark, wh, rows)
                if outputs & {"driver_standings", "constructor_standings"}:
                    seasons = [r.race_year for r in rows.select("race_year").distinct().collect()]
                if "driver_standings" in outputs:
                    marts.refresh_driver_standings(spark, wh, seasons)
                if "constructor_standings" in outputs:
                    marts.refresh_constructor_standings(spark, wh, seasons)
                rows.unpersist()
            if "calculated_race_results" in outputs:
                wh.create_typed("calculated_race_results", marts.SCORED_TYPES)
                change = scored_batch_rows(spark, raw_dir, batch, data_source, now)
                upsert_columns(spark, change, wh.spec("calculated_race_results"),
                               ["driver_id", "race_id"],
                               ["position", "points", "calculated_points"], now,
                               again="_again")
                wh.register("calculated_race_results")
        finally:
            batch.unpersist()

    stream = (read_landing_files(spark, landing, "results", max_files) if raw_files
              else read_landing(spark, landing, "results", glob, max_files))
    return _start(stream, apply, checkpoint, available_now)
