"""Stream sources and exactly-once sinks shared by the streaming jobs.

Sources are landing folders of Parquet files read with a declared schema;
files are taken in arrival order, optionally a few per micro-batch.

Sinks never delete or overwrite. Every attempt at writing micro-batch ``b``
goes to a new folder ``<path>/batch=<b>/attempt=<id>``; Spark commits a
folder's files only when the write succeeds, and a replayed batch (after a
failure or restart) holds the same rows, so readers keep one committed attempt
per batch. Two sink shapes are built on that:

* **changelog** - each micro-batch writes its rows; readers keep, per key,
  the row of the highest batch, and a ``live`` column set to false marks a
  key that no longer exists. An upsert table built from append-only files,
  so a batch costs only its own rows.
* **versions** - jobs that publish a whole table per batch write it as one
  batch folder and add a manifest entry (``<path>/_manifest``) holding what
  the next batch needs: the folder of the version written, the last id
  handed out. A replayed batch rebuilds its version from the entries of
  earlier batches only, so it is idempotent.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

BATCH = "batch"
ATTEMPT = "attempt"
FINISHED = "_finished"


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, *,
                pattern: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def run_to_end(writer, checkpoint: str, path: str | None = None) -> None:
    """Start a writer with ``availableNow`` (all data there now, then stop) and wait."""
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = w.start(path) if path else w.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def write_batch(df: DataFrame, path: str, batch_id: int) -> str:
    """Write one attempt of micro-batch ``batch_id`` under ``path``; returns its folder."""
    folder = f"{path}/{BATCH}={batch_id}/{ATTEMPT}={uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(folder)
    # An attempt counts only once this row says that all of it is there.
    df.sparkSession.range(1).select(
        F.lit(batch_id).cast("long").alias(BATCH),
        F.lit(folder.rpartition("=")[2]).alias(ATTEMPT),
    ).write.mode("append").parquet(f"{path}/{FINISHED}")
    return folder


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All finished micro-batches under ``path``, one finished attempt per batch, with ``batch``."""
    full = T.StructType(schema.fields + [T.StructField(BATCH, T.LongType()),
                                         T.StructField(ATTEMPT, T.StringType())])
    try:
        rows = spark.read.schema(full).parquet(path)
        finished = spark.read.schema(T.StructType(full[-2:])).parquet(f"{path}/{FINISHED}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], T.StructType(schema.fields + [full[BATCH]]))
    chosen = finished.groupBy(BATCH).agg(F.min(ATTEMPT).alias(ATTEMPT))
    return rows.join(chosen, [BATCH, ATTEMPT]).drop(ATTEMPT)


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function appending each micro-batch's rows to a changelog."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)
    return write


def read_changelog(spark: SparkSession, path: str, keys: Sequence[str],
                   schema: T.StructType, live: str | None = None) -> DataFrame:
    """The latest row per key across all batches of a changelog (see module doc)."""
    log = read_batches(spark, path, schema)
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    out = latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
    if live:
        out = out.filter(F.col(live)).drop(live)
    return out


def read_manifest(spark: SparkSession, path: str, before_batch: int,
                  schema: T.StructType) -> dict | None:
    """The manifest entry of the latest batch before ``before_batch``, or None."""
    entries = read_batches(spark, f"{path}/_manifest", schema)
    row = (entries.filter(F.col(BATCH) < F.lit(before_batch))
                  .orderBy(F.col(BATCH).desc()).limit(1).collect())
    return row[0].asDict() if row else None


def write_manifest(spark: SparkSession, path: str, batch_id: int, entry: dict,
                   schema: T.StructType) -> None:
    write_batch(spark.createDataFrame([entry], schema).coalesce(1), f"{path}/_manifest", batch_id)
