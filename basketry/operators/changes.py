"""Product changes: replay the shop's product command log onto the catalogue.

Commands apply in ``seq`` order (rows sharing a seq are one command):

* insert - a new product; the k-th insert gets id ``max(catalogue id) + k``;
* update - of a live id: sets product_name, quantity, price, and image (the
  uploaded image, else the image name the form carried, else NULL);
  category is kept;
* patch - of a live id: sets exactly the listed fields among product_name,
  price, category and image, NULL included; no id is an error row;
* delete - removes the id for good; ids are never reused.

Commands on ids that are not live do nothing. No validation is applied
(see :func:`validate_products` for the form rules, reported separately).

Rather than looping over the log, the replay is relational. A product is live
from its creation (a catalogue row at seq 0, or its insert) until the first
delete after that, so every command can be classified with one join to those
intervals. The final value of a field is then the value of the latest
applied command that sets it: a ``max_by`` aggregation that Spark combines
map-side, so a product receiving a large share of the commands stays cheap.
Version history and per-command results need the state just before each
command, which comes from a forward fill on the balanced ordered scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry import functions as fx
from basketry.operators import ordered
from basketry.operators.accounts import next_ids
from basketry.operators.deliveries import one_per_delivery

VALUE_FIELDS = ["product_name", "quantity", "price", "category", "image"]
UPDATE_FIELDS = ["product_name", "quantity", "price", "image"]
PATCH_FIELDS = ["product_name", "price", "category", "image"]
BASE_SEQ = 0


def distinct_commands(changes: DataFrame) -> DataFrame:
    return one_per_delivery(changes)


def _sets_column(op: Column, set_fields: Column) -> Column:
    """The value fields a command writes."""
    patch = F.filter(F.coalesce(set_fields, F.array().cast("array<string>")),
                     lambda f: f.isin(PATCH_FIELDS))
    return (F.when(op == F.lit("update"), F.array(*[F.lit(f) for f in UPDATE_FIELDS]))
            .when(op == F.lit("patch"), F.array_distinct(patch))
            .otherwise(F.array(*[F.lit(f) for f in VALUE_FIELDS])))


def numbered_inserts(products: DataFrame, commands: DataFrame,
                     last_id: int | None = None) -> DataFrame:
    """Every insert with its new product_id, consecutive after the largest id
    (or after ``last_id``, the last id already handed out)."""
    inserts = commands.filter(F.col("op") == F.lit("insert"))
    return next_ids(inserts, products, "product_id", "seq", "product_id", last_id)


def assign_insert_ids(products: DataFrame, commands: DataFrame) -> DataFrame:
    """seq and the new product_id of every insert."""
    return numbered_inserts(products, commands.select("seq", "op")).select("seq", "product_id")


def _new_values(commands: DataFrame) -> DataFrame:
    """Commands with ``image`` resolved the way an update writes it."""
    image = F.when(F.col("op") == F.lit("update"), fx.resolve_image("image", "current_image"))
    return commands.withColumn("image", image.otherwise(F.col("image")))


def creations(products: DataFrame, commands: DataFrame,
              last_id: int | None = None) -> DataFrame:
    """One row per product ever created: base rows at seq 0 and inserts with their ids."""
    base = products.select("product_id", F.lit(BASE_SEQ).cast("bigint").alias("seq"),
                           F.lit("base").alias("op"), *VALUE_FIELDS)
    columns = ["product_id", "seq", "op", *VALUE_FIELDS]
    inserts = numbered_inserts(products, commands.select(*columns), last_id)
    return base.unionByName(inserts.select(*columns))


def live_intervals(created: DataFrame, commands: DataFrame) -> DataFrame:
    """product_id, created_seq and deleted_seq (first delete after creation, or NULL)."""
    deletes = (commands.filter((F.col("op") == F.lit("delete")) & F.col("product_id").isNotNull())
                       .select("product_id", F.col("seq").alias("_del")))
    starts = created.select("product_id", F.col("seq").alias("created_seq"))
    first_delete = (deletes.join(starts, "product_id")
                           .filter(F.col("_del") > F.col("created_seq"))
                           .groupBy("product_id").agg(F.min("_del").alias("deleted_seq")))
    return starts.join(first_delete, "product_id", "left")


def classify(products: DataFrame, commands: DataFrame,
             last_id: int | None = None) -> DataFrame:
    """Every command with its product_id (assigned for inserts), ``sets`` and ``status``.

    status, first rule that holds: 'error' (patch without id), 'empty_patch'
    (no patchable field listed), 'not_found' (id not live at that point), 'ok'.
    """
    cmds = _new_values(commands)
    created = creations(products, cmds, last_id)
    spans = live_intervals(created, cmds)
    others = cmds.filter(F.col("op") != F.lit("insert"))
    labelled = others.join(spans, "product_id", "left")
    seq, born, gone = F.col("seq"), F.col("created_seq"), F.col("deleted_seq")
    is_delete = F.col("op") == F.lit("delete")
    live = born.isNotNull() & (seq > born) & (
        gone.isNull() | F.when(is_delete, seq <= gone).otherwise(seq < gone))
    sets = _sets_column(F.col("op"), F.col("set_fields"))
    status = (F.when((F.col("op") == F.lit("patch")) & F.col("product_id").isNull(), F.lit("error"))
              .when((F.col("op") == F.lit("patch")) & (F.size(sets) == 0), F.lit("empty_patch"))
              .when(~live | F.col("product_id").isNull(), F.lit("not_found"))
              .otherwise(F.lit("ok")))
    labelled = labelled.select("seq", "op", "product_id", *VALUE_FIELDS,
                           F.when(is_delete, F.array().cast("array<string>"))
                            .otherwise(sets).alias("sets"),
                           status.alias("status"))
    inserts = created.filter(F.col("op") == F.lit("insert")).select(
        "seq", "op", "product_id", *VALUE_FIELDS,
        F.array(*[F.lit(f) for f in VALUE_FIELDS]).alias("sets"), F.lit("ok").alias("status"))
    return labelled.unionByName(inserts)


def _applied(products: DataFrame, classified: DataFrame) -> DataFrame:
    """Base rows plus applied commands, as (product_id, seq, op, sets, values)."""
    base = products.select("product_id", F.lit(BASE_SEQ).cast("bigint").alias("seq"),
                           F.lit("base").alias("op"), *VALUE_FIELDS,
                           F.array(*[F.lit(f) for f in VALUE_FIELDS]).alias("sets"))
    ok = (classified.filter(F.col("status") == F.lit("ok"))
                    .select("product_id", "seq", "op", *VALUE_FIELDS, "sets"))
    return base.unionByName(ok)


def final_products(products: DataFrame, classified: DataFrame) -> DataFrame:
    """The catalogue after the whole log: per field, the latest applied value."""
    rows = _applied(products, classified)
    sets = F.col("sets")
    aggs = [F.max_by(F.struct(F.col(f).alias("v")),
                     F.when(F.array_contains(sets, f), F.col("seq"))).alias(f) for f in VALUE_FIELDS]
    aggs.append(F.max(F.when(F.col("op") == F.lit("delete"), F.lit(1))).alias("_deleted"))
    final = rows.groupBy("product_id").agg(*aggs)
    return final.filter(F.col("_deleted").isNull()).select(
        "product_id", *[F.col(f"{f}.v").alias(f) for f in VALUE_FIELDS])


def field_states(products: DataFrame, classified: DataFrame) -> DataFrame:
    """Applied rows with each field's value before (``_b_<field>``) and after
    (``_a_<field>``) the row, from a forward fill per product in seq order.

    The result stays chunked (see :mod:`basketry.operators.ordered`) so the
    version history can run its own scan without a second range shuffle.
    """
    rows = _applied(products, classified)
    wrap = {f: F.when(F.array_contains(F.col("sets"), f), F.struct(F.col(f).alias("v")))
            for f in VALUE_FIELDS}
    keys, order = ["product_id"], ["seq"]
    ch = ordered.chunk(rows, keys, order)
    return ordered.scan(ch, keys, order,
                        fills_before={f"_b_{f}": w for f, w in wrap.items()},
                        fills_upto={f"_a_{f}": w for f, w in wrap.items()})


def _changed(state: DataFrame) -> Column:
    diff = F.lit(False)
    for f in VALUE_FIELDS:
        diff = diff | ~F.col(f"_b_{f}.v").eqNullSafe(F.col(f"_a_{f}.v"))
    return diff


def change_results(classified: DataFrame, states: DataFrame) -> DataFrame:
    """Per command: seq, op, product_id, status, affected and changed (0 or 1).

    ``states`` comes from :func:`field_states`.
    """
    states = states.filter(F.col("op").isin("update", "patch"))
    altered = states.select("seq", _changed(states).alias("_altered"))
    res = classified.join(altered, "seq", "left")
    ok = F.col("status") == F.lit("ok")
    changed = (F.when(ok & F.col("op").isin("insert", "delete"), F.lit(1))
               .when(ok & F.coalesce(F.col("_altered"), F.lit(False)), F.lit(1))
               .otherwise(F.lit(0)))
    return res.select("seq", "op", "product_id", "status",
                      F.when(ok, F.lit(1)).otherwise(F.lit(0)).alias("affected"),
                      changed.alias("changed"))


def mutation_counts(results: DataFrame) -> DataFrame:
    """Per kind of command: commands, rows matched and rows actually altered."""
    return results.groupBy("op").agg(
        F.count(F.lit(1)).alias("commands"),
        F.sum("affected").cast("bigint").alias("affected"),
        F.sum("changed").cast("bigint").alias("changed"))


def version_rows(states: DataFrame) -> DataFrame:
    """The versions among ``states`` (see :func:`version_history`), still chunked,
    without the links to the neighbouring versions."""
    is_delete = F.col("op") == F.lit("delete")
    keep = F.col("op").isin("base", "insert") | is_delete | _changed(states)
    return states.filter(keep).select(
        ordered.CHUNK, "product_id", F.col("seq").alias("from_seq"), is_delete.alias("deleted"),
        *[F.when(~is_delete, F.col(f"_a_{f}.v")).alias(f) for f in VALUE_FIELDS])


def version_history(states: DataFrame) -> DataFrame:
    """Every state each product passed through: product_id, from_seq, to_seq, deleted, values.

    Versions are base rows, inserts, deletes (values NULL) and updates or
    patches that left some value different. ``states`` comes from
    :func:`field_states`; versions are a subset of its rows, so they are
    still in chunk order and the next/previous version come from a second
    scan over the same chunks. ``_prev`` holds the previous version's price.
    """
    versions = version_rows(states)
    keys, order = ["product_id"], ["from_seq"]
    ch = ordered.scan(versions, keys, order, leads={"to_seq": "from_seq"},
                      lags={"_prev": F.struct(F.col("price").alias("price"))})
    return ordered.unchunk(ch).select("product_id", "from_seq", "to_seq", "deleted",
                                      *VALUE_FIELDS, "_prev")


def price_change_history(versions: DataFrame) -> DataFrame:
    """Versions whose price differs from the product's previous version (NULL equals NULL)."""
    moved = (F.col("from_seq") != F.lit(BASE_SEQ)) & ~F.col("deleted") & F.col("_prev").isNotNull() \
        & ~F.col("_prev.price").eqNullSafe(F.col("price"))
    return versions.filter(moved).select("product_id", F.col("from_seq").alias("seq"),
                                         F.col("_prev.price").alias("old_price"),
                                         F.col("price").alias("new_price"))


def catalog_as_of(versions: DataFrame, at_seq: int) -> DataFrame:
    """The catalogue as it stood after the commands with seq <= ``at_seq``."""
    upto = versions.filter(F.col("from_seq") <= F.lit(at_seq))
    latest = upto.groupBy("product_id").agg(
        F.max_by(F.struct("deleted", *VALUE_FIELDS), F.col("from_seq")).alias("v"))
    return latest.filter(~F.col("v.deleted")).select(
        "product_id", *[F.col(f"v.{f}").alias(f) for f in VALUE_FIELDS])


def validate_products(commands: DataFrame) -> DataFrame:
    """Insert and update commands labelled with the product form's failing rules."""
    forms = commands.filter(F.col("op").isin("insert", "update"))
    checks = [
        (fx.is_blank("product_name"), "name_required"),
        (F.col("quantity").isNull(), "quantity_required"),
        (F.col("quantity") < 0, "quantity_negative"),
        (F.col("price").isNull(), "price_required"),
        (F.col("price") < 0, "price_negative"),
    ]
    errors = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for cond, name in checks]))
    return forms.select("seq", "op", errors.alias("errors")).withColumn(
        "valid", F.size("errors") == 0)


def insert_products(products: DataFrame, commands: DataFrame) -> DataFrame:
    """The catalogue plus every insert with its new id (other commands ignored)."""
    new = numbered_inserts(products, commands).select("product_id", *VALUE_FIELDS)
    return products.select("product_id", *VALUE_FIELDS).unionByName(new)


def update_products(products: DataFrame, commands: DataFrame) -> DataFrame:
    """The catalogue with only the update commands applied (latest per id wins)."""
    ups = _new_values(commands.filter((F.col("op") == F.lit("update")) &
                                      F.col("product_id").isNotNull()))
    latest = ups.groupBy("product_id").agg(
        F.max_by(F.struct(*UPDATE_FIELDS), F.col("seq")).alias("u"))
    joined = products.join(latest, "product_id", "left")
    hit = F.col("u").isNotNull()
    return joined.select("product_id", *[
        F.when(hit, F.col(f"u.{f}")).otherwise(F.col(f)).alias(f) if f in UPDATE_FIELDS
        else F.col(f) for f in VALUE_FIELDS])


def patch_products(products: DataFrame, commands: DataFrame) -> DataFrame:
    """The catalogue with only the patch commands applied, field by field."""
    patches = commands.filter((F.col("op") == F.lit("patch")) & F.col("product_id").isNotNull())
    sets = _sets_column(F.col("op"), F.col("set_fields"))
    patches = patches.withColumn("sets", sets)
    aggs = [F.max_by(F.struct(F.col(f).alias("v")),
                     F.when(F.array_contains("sets", f), F.col("seq"))).alias(f"_p_{f}")
            for f in PATCH_FIELDS]
    latest = patches.groupBy("product_id").agg(*aggs)
    joined = products.join(latest, "product_id", "left")
    cols = []
    for f in VALUE_FIELDS:
        if f in PATCH_FIELDS:
            cols.append(F.when(F.col(f"_p_{f}").isNotNull(), F.col(f"_p_{f}.v"))
                        .otherwise(F.col(f)).alias(f))
        else:
            cols.append(F.col(f))
    return joined.select("product_id", *cols)


def delete_products(products: DataFrame, commands: DataFrame) -> DataFrame:
    """The catalogue without the products that delete commands name."""
    ids = (commands.filter((F.col("op") == F.lit("delete")) & F.col("product_id").isNotNull())
                   .select("product_id").distinct())
    return products.join(ids, "product_id", "left_anti")
