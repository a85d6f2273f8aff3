"""Sessions, access decisions and carts of the request log as it streams in.

Rows may arrive up to a known delay late. Once the newest request is that much
younger than a row, nothing older can come any more and the row is settled.
Each micro-batch runs the same balanced ordered scan as the batch jobs, over
the rows that are not settled yet and one carried row per browser session
they belong to: its number, last request, account and cart so far. So no task
ever holds a whole session, however busy it is.

Results of unsettled rows are provisional. They go to a changelog, where a
later batch overwrites them; a provisional cart that turns out not to exist is
retracted with ``live=false``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry import functions as fx
from basketry.operators import ordered, sessions
from basketry.operators.deliveries import one_per_delivery
from basketry.sources import schemas
from basketry.streaming import common


def _columns(text: str) -> T.StructType:
    """A schema from ``name type`` pairs, as no session need exist yet."""
    schema = T.StructType()
    for column in text.split(", "):
        schema = schema.add(*column.split())
    return schema


# The carried row. ``session_no`` is 0 while no request of the browser session is
# settled; ``shown`` is the highest session number given out so far.
STATE = _columns(
    "session_id string, session_no integer, ts timestamp, seq long, route string, user_id long, "
    "role string, item_count long, subtotal decimal(38,2), shown integer")
LAST = ["ts", "seq", "route", "user_id", "role"]
# What is ``settled`` and the ``newest`` request, in microseconds.
MANIFEST = _columns(
    "settled long, newest long, waiting string, snapshot long")
OUTPUTS = {
    "sessions": _columns(
        "seq long, session_id string, ts timestamp, route string, session_no integer"),
    "access": _columns(
        "seq long, session_id string, session_no integer, route string, user_id long, role string, "
        "guard string, decision string"),
    "carts": _columns(
        "session_id string, session_no integer, item_count long, subtotal decimal(38,2), "
        "total decimal(38,2), is_empty boolean, live boolean"),
}
# Carried rows are written when they change, and all of them every so many batches.
SNAPSHOT_EVERY = 10


def carried_rows(spark: SparkSession, out: str, snapshot: int, batch_id: int) -> DataFrame:
    """The latest carried row of every browser session before ``batch_id``."""
    rows = common.read_batches(spark, f"{out}/state", STATE).where(
        (F.col(common.BATCH) >= snapshot) & (F.col(common.BATCH) < batch_id))
    rest = STATE.names[1:]
    latest = rows.groupBy("session_id").agg(F.max_by(F.struct(*rest), common.BATCH).alias("state"))
    return latest.select("session_id", "state.*")


def as_requests(carried: DataFrame) -> DataFrame:
    """Carried rows as the requests that lead to them: a login if someone is, and the last one."""
    settled = carried.where("session_no > 0")
    login = (settled.where("user_id is not null")
             .withColumns({"seq": F.col("seq") - 1, "route": F.lit(sessions.LOGIN)}))
    last = settled.withColumns({"user_id": F.lit(None).cast("long"), "role": F.lit(None).cast("string")})
    return login.unionByName(last).select("session_id", *LAST)


def number_on(rows: DataFrame, carried: DataFrame, ttl: str) -> DataFrame:
    """Sessionize ``rows`` from where their browser sessions stood."""
    known = as_requests(carried).withColumn("_carried", F.lit(True))
    events = rows.withColumn("_carried", F.lit(False)).unionByName(known, allowMissingColumns=True)
    first = carried.select("session_id", F.greatest("session_no", F.lit(1)).alias("_first"))
    # Several steps of a micro-batch read the numbered requests.
    return (ordered.keep(sessions.sessionize(events, ttl)).where("not _carried").join(first, "session_id", "left")
            .withColumn("session_no", F.col("session_no") + F.coalesce("_first", F.lit(1)) - 1)
            .drop("_carried", "_first"))


def totals(numbered: DataFrame, priced: DataFrame | None, carried: DataFrame,
           settled: int) -> DataFrame:
    """Per session: its cart, the part of it that is settled, and the last settled request."""
    money, old = "decimal(38,2)", F.unix_micros("ts") <= settled
    after = {"user_id": F.when(sessions.is_successful_login(), F.col("user_id"))
             .otherwise(F.col("session_user_id")),
             "role": F.when(sessions.is_successful_login(), F.col("role")).otherwise(F.col("session_role"))}
    parts = [carried.where("session_no > 0").select(
        "session_id", "session_no", "item_count", "subtotal", F.lit(True).alias("old"),
        F.struct(*LAST).alias("last"))]
    zero = [F.lit(0).cast("long").alias("item_count"), F.lit(0).cast(money).alias("subtotal")]
    parts.append(numbered.withColumns(after).select(
        "session_id", "session_no", *zero, old.alias("old"), F.struct(*LAST).alias("last")))
    if priced is not None:
        parts.append(priced.select(
            "session_id", "session_no", F.lit(1).cast("long").alias("item_count"),
            fx.line_total("price", "quantity").alias("subtotal"), old.alias("old")))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    mine = [F.sum(F.when(F.col("old"), F.col(c)).otherwise(0)) for c in ("item_count", "subtotal")]
    return rows.groupBy("session_id", "session_no").agg(
        F.sum("item_count").alias("item_count"), F.sum("subtotal").cast(money).alias("subtotal"),
        mine[0].alias("old_count"), mine[1].cast(money).alias("old_subtotal"),
        F.max_by("last", F.when(F.col("old") & F.col("last").isNotNull(), F.struct("last.ts", "last.seq")))
        .alias("last"))


def next_state(per_session: DataFrame) -> DataFrame:
    """The carried row of every browser session in ``per_session``."""
    current = F.struct("session_no", "last.*", F.col("old_count").alias("item_count"),
                       F.col("old_subtotal").alias("subtotal"))
    latest = per_session.groupBy("session_id").agg(
        F.max_by(current, F.when(F.col("last").isNotNull(), F.col("session_no"))).alias("now"),
        F.max("session_no").alias("shown"))
    return latest.select("session_id", "now.*", "shown").withColumn(
        "session_no", F.coalesce("session_no", F.lit(0))).select(*STATE.names)


def cart_changes(per_session: DataFrame, state: DataFrame, carried: DataFrame) -> DataFrame:
    """Carts as they stand, and those shown before that no longer exist."""
    carts = per_session.select("session_id", "session_no", "item_count", "subtotal",
                               F.lit(True).alias("live"))
    gone = (carried.select("session_id", F.col("shown").alias("_before"))
            .join(state.select("session_id", "shown"), "session_id").where("_before > shown")
            .select("session_id", F.explode(F.expr("sequence(shown + 1, _before)")).alias("session_no"),
                    F.lit(0).cast("long").alias("item_count"),
                    F.lit(0).cast("decimal(38,2)").alias("subtotal"), F.lit(False).alias("live")))
    return carts.unionByName(gone).withColumns(
        {"total": F.col("subtotal"), "is_empty": F.col("item_count") == 0})


def batch_writer(spark: SparkSession, mode: str, out: str, guards: DataFrame, products: DataFrame,
                 ttl: str, lateness: dt.timedelta) -> Callable[[DataFrame, int], None]:
    """foreachBatch function that brings the results of ``mode`` below ``out`` up to date.

    A batch reads what earlier ones left and writes folders of its own, so it
    can be repeated after a failure.
    """
    @ordered.released()
    def write(batch: DataFrame, batch_id: int) -> None:
        before = common.read_manifest(spark, out, batch_id, MANIFEST)
        rows = batch.select(*schemas.SESSION_EVENTS.names)
        newest = rows.agg(F.max(F.unix_micros("ts"))).first()[0]
        if before:
            # What is settled can only come again as a repeated delivery.
            waiting = spark.read.schema(schemas.SESSION_EVENTS).parquet(before["waiting"])
            rows = rows.where(F.unix_micros("ts") > before["settled"]).unionByName(waiting)
            newest = max(newest or before["newest"], before["newest"])
        if newest is None:
            return
        rows, settled = ordered.keep(one_per_delivery(rows)), newest - sessions.ttl_micros(lateness)
        snapshot = before["snapshot"] if before else batch_id
        everyone = carried_rows(spark, out, snapshot, batch_id)
        carried = ordered.keep(everyone.join(rows.select("session_id").distinct(), "session_id", "left_semi"))

        numbered = ordered.keep(number_on(rows, carried, ttl))
        priced = (sessions.price_session_adds(sessions.allowed_adds(numbered), products)
                  if mode == "carts" else None)
        per_session = ordered.keep(totals(numbered, priced, carried, settled))
        state = next_state(per_session)
        found = {"sessions": lambda: sessions.session_numbers(numbered),
                 "access": lambda: sessions.authorize_requests(numbered, guards),
                 "carts": lambda: cart_changes(per_session, state, carried)}[mode]()
        common.write_batch(found.select(*OUTPUTS[mode].names), f"{out}/log", batch_id)
        if batch_id - snapshot >= SNAPSHOT_EVERY:
            snapshot = batch_id
            state = state.unionByName(everyone.join(carried.select("session_id"), "session_id", "left_anti"))
        common.write_batch(state, f"{out}/state", batch_id)
        left = common.write_batch(rows.where(F.unix_micros("ts") > settled), f"{out}/waiting", batch_id)
        common.write_manifest(spark, out, batch_id, {"settled": settled, "newest": newest, "waiting": left,
                                                     "snapshot": snapshot}, MANIFEST)

    return write
