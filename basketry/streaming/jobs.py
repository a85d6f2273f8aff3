"""Structured Streaming versions of the live jobs.

Every job reads a landing folder as a stream, keeps its progress (and any
state) in its own checkpoint folder, and writes through a sink that tolerates
a micro-batch being replayed after a failure. Run one with ``availableNow``
to process what has arrived and stop; start it again with the same
checkpoint to resume where it left off, without loss or double counting.

Repeated deliveries (rows sharing a seq) are dropped with streaming
deduplication. For streams without an event-time column that state keeps
every seq seen; the request-log streams instead drop what is older than any
row that may still come.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.operators import accounts, carts, changes, images, ordered, sessions
from basketry.operators.deliveries import one_per_delivery
from basketry.sources import schemas
from basketry.streaming import common, session_log

# Rows arrive up to 6 hours late; one that is exactly so late must not be settled yet.
LATENESS = dt.timedelta(hours=6, seconds=1)


@dataclass
class StreamSource:
    """Where a stream's files land: a folder, optionally narrowed to a file pattern."""
    folder: str
    pattern: str | None = None
    max_files_per_trigger: int | None = None

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        return common.read_stream(spark, self.folder, schema, pattern=self.pattern,
                                  max_files_per_trigger=self.max_files_per_trigger)


# ---- Stateless streams: each row is checked on its own against a fixed table.

def stream_price_cart_adds(spark: SparkSession, source: StreamSource, products: DataFrame,
                           out: str) -> DataFrame:
    """Price add-to-cart requests as they arrive; appends priced adds to ``out/priced``."""
    adds = source.read(spark, schemas.CART_ADDS)
    priced = carts.price_cart_adds(adds, products)
    common.run_to_end(priced.writeStream.format("parquet").outputMode("append"),
                      f"{out}/_checkpoint", f"{out}/priced")
    return spark.read.schema(priced.schema).parquet(f"{out}/priced")


def stream_login_matches(spark: SparkSession, source: StreamSource, users: DataFrame,
                         out: str) -> DataFrame:
    """Check login attempts as they arrive; appends outcomes to ``out/logins``."""
    attempts = source.read(spark, schemas.LOGIN_ATTEMPTS)
    checked = accounts.match_logins(attempts, users)
    common.run_to_end(checked.writeStream.format("parquet").outputMode("append"),
                      f"{out}/_checkpoint", f"{out}/logins")
    return spark.read.schema(checked.schema).parquet(f"{out}/logins")


# ---- Running totals and catalogues kept as changelogs.

CART_PARTIALS = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("item_count", T.LongType()),
    T.StructField("subtotal", T.DecimalType(38, 2)),
])


def stream_cart_summary(spark: SparkSession, source: StreamSource, products: DataFrame,
                        out: str) -> DataFrame:
    """Keep per-cart totals current as adds arrive; refused adds are written as they come.

    Each micro-batch appends its per-cart increments under ``out/totals`` and
    its refused adds under ``out/rejected``; the current totals are the sum of
    the increments.
    """
    adds = one_per_delivery(source.read(spark, schemas.CART_ADDS))

    @ordered.released()
    def write(batch: DataFrame, batch_id: int) -> None:
        priced, rejected = carts.split_cart_adds(batch, products)
        partial = carts.cart_summary(priced).select("session_id", "item_count", "subtotal")
        common.write_batch(partial, f"{out}/totals", batch_id)
        common.write_batch(rejected, f"{out}/rejected", batch_id)

    common.run_to_end(adds.writeStream.foreachBatch(write), f"{out}/_checkpoint")
    return read_cart_totals(spark, f"{out}/totals")


REJECTED_ROWS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("reason", T.StringType()),
])


def read_rejected_adds(spark: SparkSession, out: str) -> DataFrame:
    """The refused adds a :func:`stream_cart_summary` run wrote under ``out``."""
    return common.read_batches(spark, f"{out}/rejected", REJECTED_ROWS).drop(common.BATCH)


def read_cart_totals(spark: SparkSession, path: str) -> DataFrame:
    parts = common.read_batches(spark, path, CART_PARTIALS)
    summed = parts.groupBy("session_id").agg(
        F.sum("item_count").cast("bigint").alias("item_count"),
        F.sum("subtotal").cast("decimal(38,2)").alias("subtotal"))
    return summed.select("session_id", "item_count", "subtotal",
                         F.lit(0).cast("decimal(38,2)").alias("shipping"),
                         F.col("subtotal").alias("total"))


IMAGE_PARTIALS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("copies", T.LongType()),
])


def stream_ingest_images(spark: SparkSession, source: StreamSource, out: str) -> DataFrame:
    """Keep the image catalogue current as files appear.

    Paths are deduplicated across batches by streaming state, so each batch's
    per-name count of new paths adds up to the copies; the latest upload of a
    name wins even when an older one arrives later.
    """
    files = one_per_delivery(source.read(spark, schemas.IMAGE_FILES), "path")

    @ordered.released()
    def write(batch: DataFrame, batch_id: int) -> None:
        common.write_batch(images.ingest_images(batch), f"{out}/catalogue", batch_id)

    common.run_to_end(files.writeStream.foreachBatch(write), f"{out}/_checkpoint")
    return read_image_catalogue(spark, f"{out}/catalogue")


def read_image_catalogue(spark: SparkSession, path: str) -> DataFrame:
    parts = common.read_batches(spark, path, IMAGE_PARTIALS)
    # Pictures stay where they are until their batch is known to hold the latest.
    best = parts.groupBy("file_name").agg(
        F.max_by(common.BATCH, F.struct("modificationTime", "path")).alias(common.BATCH),
        F.sum("copies").cast("bigint").alias("copies"))
    return (parts.drop("copies").join(best, ["file_name", common.BATCH])
            .select("file_name", *images.FILE_COLUMNS, "copies"))


# ---- Tables published as a new version per micro-batch.

PRODUCT_MANIFEST = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("last_id", T.LongType()),
])


def stream_product_changes(spark: SparkSession, source: StreamSource, products: DataFrame,
                           out: str) -> DataFrame:
    """Keep the product table current from a stream of product commands.

    Micro-batch ``b`` applies its commands (in seq order) to the version left
    by the previous batch and writes a new version under ``out/versions``; the
    manifest names it. Insert ids continue from
    the last id handed out, which the manifest carries across batches and
    restarts. Commands must arrive in seq order across batches.
    """
    commands = one_per_delivery(source.read(spark, schemas.PRODUCT_CHANGES))
    start_last = products.select(F.coalesce(F.max("product_id"), F.lit(0)).cast("bigint")).first()[0]

    @ordered.released()
    def write(batch: DataFrame, batch_id: int) -> None:
        prev = common.read_manifest(spark, out, batch_id, PRODUCT_MANIFEST)
        if prev is None:
            current, last_id = products, start_last
        else:
            current = spark.read.schema(schemas.PRODUCTS).parquet(prev["version"])
            last_id = prev["last_id"]
        classified = changes.classify(current, batch, last_id).persist()
        inserted = classified.filter(F.col("op") == F.lit("insert"))
        new_last = inserted.select(F.max("product_id")).first()[0]
        final = changes.final_products(current, classified)
        version = common.write_batch(final, f"{out}/versions", batch_id)
        common.write_manifest(spark, out, batch_id,
                              {"version": version,
                               "last_id": last_id if new_last is None else new_last},
                              PRODUCT_MANIFEST)
        classified.unpersist()

    common.run_to_end(commands.writeStream.foreachBatch(write), f"{out}/_checkpoint")
    latest = common.read_manifest(spark, out, 1 << 62, PRODUCT_MANIFEST)
    if latest is None:
        return products
    return spark.read.schema(schemas.PRODUCTS).parquet(latest["version"])


USER_MANIFEST = T.StructType([T.StructField("last_id", T.LongType())])


def stream_register_users(spark: SparkSession, source: StreamSource, users: DataFrame,
                          out: str) -> DataFrame:
    """Append accepted sign-up forms to the user table as they arrive.

    Batch ``b`` writes its new users under ``out/added`` and every form's
    status under ``out/status``; ids continue from the last
    id in the manifest. The user table is the starting table plus all
    added batches.
    """
    forms = one_per_delivery(source.read(spark, schemas.REGISTRATIONS))
    start_last = users.select(F.coalesce(F.max("user_id"), F.lit(0)).cast("bigint")).first()[0]

    @ordered.released()
    def write(batch: DataFrame, batch_id: int) -> None:
        prev = common.read_manifest(spark, out, batch_id, USER_MANIFEST)
        last_id = start_last if prev is None else prev["last_id"]
        new, status = accounts.accepted_users(users, batch, last_id)
        new = new.persist()
        common.write_batch(new, f"{out}/added", batch_id)
        common.write_batch(status, f"{out}/status", batch_id)
        top = new.select(F.max("user_id")).first()[0]
        common.write_manifest(spark, out, batch_id,
                              {"last_id": last_id if top is None else top}, USER_MANIFEST)
        new.unpersist()

    common.run_to_end(forms.writeStream.foreachBatch(write), f"{out}/_checkpoint")
    added = common.read_batches(spark, f"{out}/added", schemas.USERS)
    base = users.select(*accounts.USER_COLUMNS)
    return base.unionByName(added.select(*accounts.USER_COLUMNS))


# ---- Sessions over the request log.

SESSION_KEYS = {"sessions": ["seq"], "access": ["seq"], "carts": ["session_id", "session_no"]}


def stream_session_events(spark: SparkSession, source: StreamSource, mode: str, out: str, *,
                          guards: DataFrame, products: DataFrame,
                          ttl: str = sessions.DEFAULT_TTL,
                          lateness: dt.timedelta = LATENESS) -> DataFrame:
    """Follow the sessions of the request log as it streams in; see :mod:`session_log`.

    mode 'sessions' numbers every event's session, 'access' decides every
    request, 'carts' keeps one cart per numbered session. Results are read
    back from the changelog.
    """
    events = source.read(spark, schemas.SESSION_EVENTS)
    write = session_log.batch_writer(spark, mode, out, guards, products, ttl, lateness)
    common.run_to_end(events.writeStream.foreachBatch(write), f"{out}/_checkpoint")
    live = "live" if mode == "carts" else None
    return common.read_changelog(spark, f"{out}/log", SESSION_KEYS[mode], session_log.OUTPUTS[mode], live)
