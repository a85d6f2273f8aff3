"""As-of lookups: each request sees a product as it stood when the request arrived.

Requests (cart adds) and product versions share one arrival clock (``seq``).
Most products never change, so their requests find the only version by a plain
join. For the others, requests and versions are put into one stream per
product ordered by seq, and every request takes the last version before it: a
forward fill on the balanced ordered scan, so a hot product is split across
many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry import functions as fx
from basketry.operators import ordered

STATE_FIELDS = ["deleted", "product_name", "price", "image"]


def state_before(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Requests with a non-null product_id, plus ``_at``: the product's last version
    with from_seq < seq (NULL when the product did not exist yet)."""
    payload = [c for c in requests.columns if c not in ("product_id", "seq")]
    state = F.struct(*STATE_FIELDS)
    products = versions.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_versions"),
        F.min_by(F.struct("from_seq", state.alias("state")), "from_seq").alias("_first"))
    known = requests.filter(F.col("product_id").isNotNull()).join(products, "product_id", "left")
    changed = F.coalesce(F.col("_versions") > 1, F.lit(False))
    steady = known.filter(~changed).select(
        "product_id", "seq", *payload,
        F.when(F.col("_first.from_seq") < F.col("seq"), F.col("_first.state")).alias("_at"))
    moving = versions.join(products.filter("_versions > 1").select("product_id"), "product_id")
    return steady.unionByName(_last_before(known.filter(changed), moving, payload))


def _last_before(requests: DataFrame, versions: DataFrame, payload: list[str]) -> DataFrame:
    reqs = requests.select(
        "product_id", "seq", F.lit(1).alias("_kind"),
        F.lit(None).cast(versions.select(F.struct(*STATE_FIELDS)).schema[0].dataType).alias("_state"),
        F.struct(*payload).alias("_req"))
    vers = versions.select(
        "product_id", F.col("from_seq").alias("seq"), F.lit(0).alias("_kind"),
        F.struct(*STATE_FIELDS).alias("_state"),
        F.lit(None).cast(reqs.schema["_req"].dataType).alias("_req"))
    rows = vers.unionByName(reqs)
    keys, order = ["product_id"], ["seq", "_kind"]
    ch = ordered.chunk(rows, keys, order)
    ch = ordered.scan(ch, keys, order, fills_before={"_at": "_state"})
    hits = ordered.unchunk(ch).filter(F.col("_kind") == 1)
    return hits.select("product_id", "seq", *[F.col(f"_req.{c}").alias(c) for c in payload], "_at")


def accepted(stated: DataFrame) -> DataFrame:
    """Requests whose product was live: with the name, price and image it had then."""
    live = stated.filter(F.col("_at").isNotNull() & ~F.col("_at.deleted"))
    return live.withColumns({"product_name": F.col("_at.product_name"),
                             "price": F.col("_at.price"), "image": F.col("_at.image")})


def refused(requests: DataFrame, stated: DataFrame) -> DataFrame:
    """Requests refused: 'missing_id', 'deleted' (was live, deleted before) or 'not_found'."""
    missing = (requests.filter(F.col("product_id").isNull())
               .withColumn("reason", F.lit("missing_id")))
    gone = stated.filter(F.col("_at").isNull() | F.col("_at.deleted")).withColumn(
        "reason", F.when(F.col("_at").isNull(), F.lit("not_found")).otherwise(F.lit("deleted")))
    return missing.unionByName(gone.drop("_at"))


def price_cart_adds_asof(adds: DataFrame, versions: DataFrame) -> DataFrame:
    """Accepted adds priced with the product as it stood when each add arrived.

    ``adds`` holds seq, session_id, product_id and quantity_raw (one row per
    seq); ``versions`` is a product version history (product_id, from_seq,
    deleted, product_name, price, image).
    """
    stated = accepted(state_before(adds, versions))
    return stated.select("seq", "session_id", "product_id", "product_name", "price", "image",
                         fx.cart_quantity("quantity_raw").alias("quantity"))
