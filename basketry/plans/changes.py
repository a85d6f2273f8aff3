"""Product command log jobs: replay, version history, per-command results, as-of
pricing and the single-kind appliers. See :mod:`basketry.plans.carts` for
conventions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry import functions as fx
from basketry.operators import asof, carts, catalog, changes, sessions
from basketry.plans.carts import ADDS_SQL, QUANTITY_SQL
from basketry.plans.catalog import INVENTORY_SQL_BODY
from basketry.plans.sessions import SESSIONIZED_SQL, replay_carts_sql
from basketry.session import scratch_path
from basketry.sources import read_table, write_tables

# Point of the log the registered as-of catalogue is rebuilt at (mid-March 2026).
AT_SEQ = 1815000000000000000


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    products = read_table(spark, root, "products")
    commands = changes.distinct_commands(read_table(spark, root, "product_changes"))
    return products, commands


class Replay:
    """The replayed log of one catalogue, sharing intermediate results between outputs."""

    def __init__(self, products: DataFrame, commands: DataFrame):
        self.products = products
        # The command log feeds several branches (inserts, deletes, the rest).
        self.commands = commands.persist()
        # Reused by every output; persisted so it is computed once.
        self.classified = changes.classify(products, self.commands).persist()
        self._states: DataFrame | None = None
        self._versions: DataFrame | None = None

    @classmethod
    def of(cls, spark: SparkSession, root: str) -> "Replay":
        return cls(*_inputs(spark, root))

    def final(self) -> DataFrame:
        return changes.final_products(self.products, self.classified)

    def states(self) -> DataFrame:
        if self._states is None:
            self._states = changes.field_states(self.products, self.classified).persist()
        return self._states

    def results(self) -> DataFrame:
        return changes.change_results(self.classified, self.states())

    def version_rows(self) -> DataFrame:
        """Versions without their to_seq links: enough for as-of lookups."""
        return changes.version_rows(self.states())

    def versions(self) -> DataFrame:
        if self._versions is None:
            self._versions = changes.version_history(self.states())
        return self._versions


def write_product_changes(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Replay the log and write the new product table, the per-command results and
    the version history under ``out`` (a new folder; nothing is overwritten)."""
    replay = Replay.of(spark, root)
    outputs = {
        "products": (replay.final().sortWithinPartitions("product_id"), f"{out}/products"),
        "results": (replay.results(), f"{out}/change_results"),
        "versions": (replay.versions().drop("_prev"), f"{out}/product_versions"),
    }
    # The three outputs share persisted inputs and are independent.
    return write_tables(outputs)


def apply_product_changes(spark: SparkSession, root: str) -> DataFrame:
    """Replay the product command log onto the catalogue; returns the written new version."""
    paths = write_product_changes(spark, root, scratch_path(spark, "product-changes"))
    return spark.read.parquet(paths["products"])


PATCHABLE = "('product_name', 'price', 'category', 'image')"
ALL_FIELDS = "['product_name', 'quantity', 'price', 'category', 'image']"
FIELDS = ["product_name", "quantity", "price", "category", "image"]
_AFTER = ",\n".join(
    f"last_value(CASE WHEN list_contains(sets, '{f}') THEN struct_pack(v := {f}) END IGNORE NULLS) "
    f"OVER wa AS a_{f},\n"
    f"last_value(CASE WHEN list_contains(sets, '{f}') THEN struct_pack(v := {f}) END IGNORE NULLS) "
    f"OVER wb AS b_{f}" for f in FIELDS)
_DIFF = " OR ".join(f"(a_{f}.v IS DISTINCT FROM b_{f}.v)" for f in FIELDS)

REPLAY_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM product_changes),
ins AS (SELECT seq, (SELECT coalesce(max(product_id), 0) FROM products)
                    + row_number() OVER (ORDER BY seq) AS product_id,
               product_name, quantity, price, category, image FROM c WHERE op = 'insert'),
created AS (SELECT product_id, CAST(0 AS BIGINT) AS created_seq FROM products
            UNION ALL SELECT product_id, seq FROM ins),
spans AS (SELECT cr.product_id, cr.created_seq,
                 (SELECT min(d.seq) FROM c d WHERE d.op = 'delete' AND d.product_id = cr.product_id
                  AND d.seq > cr.created_seq) AS deleted_seq FROM created cr),
cls AS (
  SELECT c.seq, c.op, c.product_id,
         CASE WHEN c.op = 'patch' AND c.product_id IS NULL THEN 'error'
              WHEN c.op = 'patch' AND len(list_filter(coalesce(c.set_fields, []),
                   lambda x: x IN {PATCHABLE})) = 0 THEN 'empty_patch'
              WHEN s.created_seq IS NULL OR c.seq <= s.created_seq
                   OR (s.deleted_seq IS NOT NULL AND
                       CASE WHEN c.op = 'delete' THEN c.seq > s.deleted_seq
                            ELSE c.seq >= s.deleted_seq END) THEN 'not_found'
              ELSE 'ok' END AS status,
         c.product_name, c.quantity, c.price, c.category,
         CASE WHEN c.op = 'update' THEN coalesce(c.image, c.current_image) ELSE c.image END AS image,
         CASE WHEN c.op = 'update' THEN ['product_name', 'quantity', 'price', 'image']
              WHEN c.op = 'patch' THEN list_filter(coalesce(c.set_fields, []), lambda x: x IN {PATCHABLE})
              ELSE CAST([] AS VARCHAR[]) END AS sets
  FROM c LEFT JOIN spans s ON c.product_id = s.product_id WHERE c.op <> 'insert'
  UNION ALL
  SELECT seq, 'insert', product_id, 'ok', product_name, quantity, price, category, image,
         {ALL_FIELDS} FROM ins),
rws AS (SELECT product_id, CAST(0 AS BIGINT) AS seq, 'base' AS op, product_name, quantity, price,
               category, image, {ALL_FIELDS} AS sets FROM products
        UNION ALL SELECT product_id, seq, op, product_name, quantity, price, category, image, sets
        FROM cls WHERE status = 'ok'),
st AS (SELECT product_id, seq, op, {_AFTER}
       FROM rws WINDOW wa AS (PARTITION BY product_id ORDER BY seq ROWS UNBOUNDED PRECEDING),
                       wb AS (PARTITION BY product_id ORDER BY seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
stc AS (SELECT *, ({_DIFF}) AS altered FROM st),
vers AS (SELECT product_id, seq AS from_seq,
                lead(seq) OVER (PARTITION BY product_id ORDER BY seq) AS to_seq,
                op = 'delete' AS deleted,
                {", ".join(f"CASE WHEN op <> 'delete' THEN a_{f}.v END AS {f}" for f in FIELDS)}
         FROM stc WHERE op IN ('base', 'insert', 'delete') OR altered)
"""

APPLY_PRODUCT_CHANGES_SQL = REPLAY_SQL + f"""
SELECT product_id, {", ".join(FIELDS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY from_seq DESC) AS rn FROM vers)
WHERE rn = 1 AND NOT deleted
"""


def product_change_results(spark: SparkSession, root: str) -> DataFrame:
    """Whether every product command matched a product and whether it altered it."""
    return Replay.of(spark, root).results()


PRODUCT_CHANGE_RESULTS_SQL = REPLAY_SQL + """
SELECT cls.seq, cls.op, cls.product_id, cls.status,
       CAST(CASE WHEN cls.status = 'ok' THEN 1 ELSE 0 END AS INTEGER) AS affected,
       CAST(CASE WHEN cls.status = 'ok' AND (cls.op IN ('insert', 'delete') OR coalesce(stc.altered, false))
                 THEN 1 ELSE 0 END AS INTEGER) AS changed
FROM cls LEFT JOIN stc ON cls.seq = stc.seq AND stc.op IN ('update', 'patch')
"""


def mutation_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per kind of product command: commands, rows matched and rows altered."""
    return changes.mutation_counts(Replay.of(spark, root).results())


MUTATION_COUNTS_SQL = f"""
SELECT op, count(*) AS commands, CAST(sum(affected) AS BIGINT) AS affected,
       CAST(sum(changed) AS BIGINT) AS changed
FROM ({PRODUCT_CHANGE_RESULTS_SQL}) r GROUP BY op
"""


def product_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every state each product passed through while the log was applied."""
    return Replay.of(spark, root).versions().drop("_prev")


PRODUCT_VERSION_HISTORY_SQL = REPLAY_SQL + "SELECT * FROM vers"


def price_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Every price change each product went through."""
    return changes.price_change_history(Replay.of(spark, root).versions())


PRICE_CHANGE_HISTORY_SQL = REPLAY_SQL + """
SELECT product_id, from_seq AS seq, prev_price AS old_price, price AS new_price FROM (
  SELECT *, lag(price) OVER w AS prev_price, lag(from_seq) OVER w AS prev_seq
  FROM vers WINDOW w AS (PARTITION BY product_id ORDER BY from_seq))
WHERE from_seq <> 0 AND NOT deleted AND prev_seq IS NOT NULL
  AND prev_price IS DISTINCT FROM price
"""


def catalog_as_of(spark: SparkSession, root: str, at_seq: int = AT_SEQ) -> DataFrame:
    """The catalogue as it stood at a point of the command log."""
    return changes.catalog_as_of(Replay.of(spark, root).version_rows(), at_seq)


CATALOG_AS_OF_SQL = REPLAY_SQL + f"""
SELECT product_id, {", ".join(FIELDS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY from_seq DESC) AS rn
  FROM vers WHERE from_seq <= {AT_SEQ})
WHERE rn = 1 AND NOT deleted
"""


def inventory_after_changes(spark: SparkSession, root: str) -> DataFrame:
    """The admin stock listing of the catalogue after the whole command log."""
    return catalog.inventory_report(Replay.of(spark, root).final(), "")


INVENTORY_AFTER_CHANGES_SQL = (INVENTORY_SQL_BODY + f" FROM ({APPLY_PRODUCT_CHANGES_SQL}) f")


def assign_product_ids(spark: SparkSession, root: str) -> DataFrame:
    """The product id each insert command of the log receives."""
    products, commands = _inputs(spark, root)
    return changes.assign_insert_ids(products, commands)


ASSIGN_PRODUCT_IDS_SQL = """
SELECT seq, (SELECT coalesce(max(product_id), 0) FROM products)
            + row_number() OVER (ORDER BY seq) AS product_id
FROM (SELECT DISTINCT seq FROM product_changes WHERE op = 'insert') i
"""


def insert_products(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue plus the log's inserts with new ids."""
    return changes.insert_products(*_inputs(spark, root))


INSERT_PRODUCTS_SQL = f"""
SELECT * FROM products UNION ALL
SELECT (SELECT coalesce(max(product_id), 0) FROM products) + row_number() OVER (ORDER BY seq),
       product_name, quantity, price, category, image
FROM (SELECT DISTINCT seq, product_name, quantity, price, category, image
      FROM product_changes WHERE op = 'insert') i
"""


def update_products(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue with the log's full-form updates applied."""
    return changes.update_products(*_inputs(spark, root))


UPDATE_PRODUCTS_SQL = """
WITH u AS (SELECT product_id, arg_max(struct_pack(n := product_name, q := quantity, p := price,
                  i := coalesce(image, current_image)), seq) AS u
           FROM (SELECT DISTINCT * FROM product_changes) c
           WHERE op = 'update' AND product_id IS NOT NULL GROUP BY product_id)
SELECT p.product_id,
       CASE WHEN u.u IS NULL THEN p.product_name ELSE u.u.n END AS product_name,
       CASE WHEN u.u IS NULL THEN p.quantity ELSE u.u.q END AS quantity,
       CASE WHEN u.u IS NULL THEN p.price ELSE u.u.p END AS price,
       p.category,
       CASE WHEN u.u IS NULL THEN p.image ELSE u.u.i END AS image
FROM products p LEFT JOIN u ON p.product_id = u.product_id
"""


def patch_products(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue with the log's partial edits applied field by field."""
    return changes.patch_products(*_inputs(spark, root))


def _patch_field_sql(f: str) -> str:
    return (f"(SELECT arg_max(struct_pack(v := c.{f}), c.seq) FROM pc c "
            f"WHERE c.product_id = p.product_id AND list_contains(c.set_fields, '{f}'))")


PATCH_PRODUCTS_SQL = f"""
WITH pc AS (SELECT DISTINCT * FROM product_changes WHERE op = 'patch' AND product_id IS NOT NULL),
x AS (SELECT p.*, {", ".join(f"{_patch_field_sql(f)} AS x_{f}"
                             for f in ["product_name", "price", "category", "image"])}
      FROM products p)
SELECT product_id,
       CASE WHEN x_product_name IS NULL THEN product_name ELSE x_product_name.v END AS product_name,
       quantity,
       CASE WHEN x_price IS NULL THEN price ELSE x_price.v END AS price,
       CASE WHEN x_category IS NULL THEN category ELSE x_category.v END AS category,
       CASE WHEN x_image IS NULL THEN image ELSE x_image.v END AS image
FROM x
"""


def delete_products(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue without the products the log's deletes name."""
    return changes.delete_products(*_inputs(spark, root))


DELETE_PRODUCTS_SQL = """
SELECT * FROM products WHERE product_id NOT IN (
  SELECT product_id FROM product_changes WHERE op = 'delete' AND product_id IS NOT NULL)
"""


def validate_products(spark: SparkSession, root: str) -> DataFrame:
    """Insert and update commands labelled with the product form's failing rules."""
    _, commands = _inputs(spark, root)
    return changes.validate_products(commands)


VALIDATE_PRODUCTS_SQL = """
SELECT seq, op, errors, len(errors) = 0 AS valid FROM (
  SELECT seq, op, list_filter([
      CASE WHEN product_name IS NULL OR product_name = '' THEN 'name_required' END,
      CASE WHEN quantity IS NULL THEN 'quantity_required' END,
      CASE WHEN quantity < 0 THEN 'quantity_negative' END,
      CASE WHEN price IS NULL THEN 'price_required' END,
      CASE WHEN price < 0 THEN 'price_negative' END], lambda x: x IS NOT NULL) AS errors
  FROM (SELECT DISTINCT seq, op, product_name, quantity, price FROM product_changes
        WHERE op IN ('insert', 'update')) c)
"""


# ---- As-of pricing: cart adds priced with the product as it stood at the add.

def _asof_adds(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    replay = Replay.of(spark, root)
    adds = carts.dedupe_by_seq(read_table(spark, root, "cart_adds")).select(
        "seq", "session_id", "product_id", "quantity_raw")
    return adds, asof.state_before(adds, replay.version_rows())


def price_cart_adds_asof(spark: SparkSession, root: str) -> DataFrame:
    """Each add priced with the product as it stood when the add arrived."""
    replay = Replay.of(spark, root)
    adds = carts.dedupe_by_seq(read_table(spark, root, "cart_adds")).select(
        "seq", "session_id", "product_id", "quantity_raw")
    return asof.price_cart_adds_asof(adds, replay.version_rows())


ASOF_PRICED_SQL = REPLAY_SQL + f""",
a AS {ADDS_SQL},
j AS (SELECT a.*, v.deleted, v.product_name, v.price, v.image, v.from_seq
      FROM a ASOF LEFT JOIN vers v ON a.product_id = v.product_id AND a.seq > v.from_seq)
"""

PRICE_CART_ADDS_ASOF_SQL = ASOF_PRICED_SQL + f"""
SELECT seq, session_id, product_id, product_name, price, image, {QUANTITY_SQL} AS quantity
FROM j WHERE from_seq IS NOT NULL AND NOT deleted
"""


def rejected_cart_adds_asof(spark: SparkSession, root: str) -> DataFrame:
    """Adds refused because the product did not exist, or was deleted, at the add."""
    adds, stated = _asof_adds(spark, root)
    return asof.refused(adds, stated).select("seq", "session_id", "product_id", "reason")


REJECTED_CART_ADDS_ASOF_SQL = ASOF_PRICED_SQL + """
SELECT seq, session_id, product_id,
       CASE WHEN product_id IS NULL THEN 'missing_id' WHEN from_seq IS NULL THEN 'not_found'
            ELSE 'deleted' END AS reason
FROM j WHERE product_id IS NULL OR from_seq IS NULL OR deleted
"""


def asof_cart_summary(spark: SparkSession, root: str) -> DataFrame:
    """Cart totals with every item priced as it stood when added."""
    return carts.cart_summary(price_cart_adds_asof(spark, root))


ASOF_CART_SUMMARY_SQL = f"""
SELECT session_id, count(*) AS item_count,
       CAST(sum(coalesce(price, 0) * quantity) AS DECIMAL(38,2)) AS subtotal,
       CAST(0 AS DECIMAL(38,2)) AS shipping,
       CAST(sum(coalesce(price, 0) * quantity) AS DECIMAL(38,2)) AS total
FROM ({PRICE_CART_ADDS_ASOF_SQL}) p GROUP BY session_id
"""


def stale_cart_prices(spark: SparkSession, root: str) -> DataFrame:
    """Cart lines whose add-time price no longer matches the final catalogue."""
    replay = Replay.of(spark, root)
    adds = carts.dedupe_by_seq(read_table(spark, root, "cart_adds")).select(
        "seq", "session_id", "product_id", "quantity_raw")
    lines = asof.accepted(asof.state_before(adds, replay.version_rows()))
    now = replay.final().select("product_id", F.col("price").alias("price_now"),
                                F.lit(True).alias("_live"))
    joined = lines.join(now, "product_id", "left")
    status = F.when(F.col("_live").isNull(), F.lit("deleted")).when(
        ~F.col("price").eqNullSafe(F.col("price_now")), F.lit("changed"))
    return joined.select("seq", "session_id", "product_id", F.col("price").alias("price_at_add"),
                         "price_now", status.alias("status")).filter(F.col("status").isNotNull())


STALE_CART_PRICES_SQL = f"""
WITH l AS ({PRICE_CART_ADDS_ASOF_SQL}), f AS ({APPLY_PRODUCT_CHANGES_SQL})
SELECT l.seq, l.session_id, l.product_id, l.price AS price_at_add, f.price AS price_now,
       CASE WHEN f.product_id IS NULL THEN 'deleted' ELSE 'changed' END AS status
FROM l LEFT JOIN f ON l.product_id = f.product_id
WHERE f.product_id IS NULL OR l.price IS DISTINCT FROM f.price
"""


def replay_carts_asof(spark: SparkSession, root: str) -> DataFrame:
    """Carts rebuilt from the request log, each item priced as it stood when added."""
    replay = Replay.of(spark, root)
    sess = sessions.sessionize(read_table(spark, root, "session_events")).persist()
    adds = sessions.allowed_adds(sess).select("seq", "session_id", "session_no", "product_id",
                                              "quantity_raw")
    lines = asof.accepted(asof.state_before(adds, replay.version_rows())).select(
        "session_id", "session_no", "price", fx.cart_quantity("quantity_raw").alias("quantity"))
    return sessions.replay_carts(sess, lines)


REPLAY_CARTS_ASOF_SQL = REPLAY_SQL + f""",
s AS ({SESSIONIZED_SQL}),
a AS (SELECT * FROM s WHERE route = 'POST /add-to-cart/:id' AND session_user_id IS NOT NULL),
j AS (SELECT a.*, v.deleted, v.price AS vprice, v.from_seq
      FROM a ASOF LEFT JOIN vers v ON a.product_id = v.product_id AND a.seq > v.from_seq),
lines AS (SELECT session_id, session_no, seq,
                 CAST(coalesce(vprice, 0) * {QUANTITY_SQL} AS DECIMAL(38,2)) AS line_total
          FROM j WHERE from_seq IS NOT NULL AND NOT deleted)
""" + replay_carts_sql("SELECT * FROM lines", "SELECT * FROM s")
