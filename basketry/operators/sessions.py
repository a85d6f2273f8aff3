"""Sessions from the web server's request log.

A browser session (``session_id``) is split into numbered sessions: a new one
starts at an event whose timestamp is at least ``ttl`` after the previous
event's, and at the event after a logout (the logout belongs to the session
it ends). Events are ordered by (ts, seq). The session user of an event is
the account of the latest successful login strictly before it in the same
session; a failed login changes nothing.

These are order-dependent scans per session_id. One kiosk session holds a
large share of the log, so they run on the balanced ordered scan of
:mod:`basketry.operators.ordered` rather than a per-session window.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry import functions as fx
from basketry.operators import carts, ordered
from basketry.operators.deliveries import one_per_delivery

LOGIN = "POST /login"
LOGOUT = "GET /logout"
ADD_TO_CART = "POST /add-to-cart/:id"
PRODUCT_WRITES = ["POST /addProduct", "POST /updateProduct/:id", "GET /deleteProduct/:id"]
DEFAULT_TTL = "7 days"

KEYS = ["session_id"]
ORDER = ["ts", "seq"]

_UNITS = {"day": 86400, "hour": 3600, "minute": 60, "second": 1}


def ttl_micros(ttl: str | dt.timedelta) -> int:
    """Microseconds in a lifetime given as a timedelta or text like '7 days', '12 hours'."""
    if isinstance(ttl, dt.timedelta):
        return int(ttl.total_seconds() * 1_000_000)
    m = re.fullmatch(r"\s*(\d+)\s*(day|hour|minute|second)s?\s*", ttl.lower())
    if not m:
        raise ValueError(f"unsupported ttl {ttl!r}")
    return int(m.group(1)) * _UNITS[m.group(2)] * 1_000_000


def is_successful_login(route="route", user_id="user_id") -> Column:
    return (F.col(route) == F.lit(LOGIN)) & F.col(user_id).isNotNull()


def sessionize(events: DataFrame, ttl: str | dt.timedelta = DEFAULT_TTL,
               partitions: int | None = None) -> DataFrame:
    """Every distinct event with ``session_no`` and its session user.

    Adds ``session_no`` (1, 2, ... per session_id), ``session_user_id`` and
    ``session_role`` (NULL without a logged-in user).

    Requests are shuffled once, by session_id. Only sessions that hold much of
    the log are cut into chunks of time: within each chunk the breaks, the last
    session start and the last login are found with windows; per chunk, one
    summary row carries its first and last event, break count, last start and
    last login to the next chunks of the same session_id.
    """
    limit = F.lit(ttl_micros(ttl))
    keys, part = KEYS, ordered.CHUNK
    ch, cut = ordered.slice_busy_keys(events, "session_id", "ts", partitions)
    wl = Window.partitionBy(part, *keys).orderBy(*ORDER)
    upto = wl.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = wl.rowsBetween(Window.unboundedPreceding, -1)
    at = F.struct("ts", "seq")

    # Repeated deliveries sort next to each other; all but the first are marked.
    local = ch.select("*", F.lag("seq").over(wl).alias("_pseq"), F.lag("ts").over(wl).alias("_pts"),
                      F.lag("route").over(wl).alias("_proute"))
    copy = F.col("_pseq").isNotNull() & (F.col("_pseq") == F.col("seq"))
    gap = F.unix_micros(F.col("ts")) - F.unix_micros(F.col("_pts"))
    breaks = (~copy & F.col("_pts").isNotNull() &
              ((gap >= limit) | (F.col("_proute") == F.lit(LOGOUT))))
    login = F.when(is_successful_login() & ~copy, F.struct("ts", "seq", "user_id", "role"))
    local = local.select("*", copy.alias("_copy"), breaks.alias("_b"), login.alias("_login_here"))
    local = local.select(
        "*",
        F.sum(F.col("_b").cast("int")).over(upto).alias("_nb"),
        F.last("_login_here", ignorenulls=True).over(before).alias("_login_local"),
        F.last(F.when(F.col("_b"), at), ignorenulls=True).over(upto).alias("_start_local"))
    start, lg, base = F.col("_start_local"), F.col("_login_local"), F.lit(1)
    if cut:
        # A few busy sessions' chunks.
        carried = F.broadcast(_carried(local.where(F.col(part) > 0), limit))
        local = local.join(carried, [part, *keys], "left")
        start, lg = F.coalesce(start, "_start_first"), F.coalesce(lg, "_login_carried")
        base = F.coalesce("_base_no", base)
    same = lg.isNotNull() & (
        start.isNull() | (start["ts"] < lg["ts"]) |
        ((start["ts"] == lg["ts"]) & (start["seq"] <= lg["seq"])))
    return local.where(~F.col("_copy")).select(
        *events.columns, (base + F.col("_nb")).cast("int").alias("session_no"),
        F.when(same, lg["user_id"]).alias("session_user_id"),
        F.when(same, lg["role"]).alias("session_role"))


def _carried(local: DataFrame, limit: Column) -> DataFrame:
    """What each chunk of a session_id takes over from those before: one row per chunk."""
    keys, part, at = KEYS, ordered.CHUNK, F.struct("ts", "seq")
    summary = local.groupBy(part, *keys).agg(
        F.min_by(at, at).alias("_first"),
        F.max_by(F.struct("ts", "route"), at).alias("_last"),
        F.sum(F.col("_b").cast("int")).alias("_nb_chunk"),
        F.max_by("_login_here", F.when(F.col("_login_here").isNotNull(), at)).alias("_login_chunk"),
        F.max_by(at, F.when(F.col("_b"), at)).alias("_start_chunk"))
    wc = Window.partitionBy(*keys).orderBy(part)
    earlier = wc.rowsBetween(Window.unboundedPreceding, -1)
    prev = F.lag("_last").over(wc)
    first_gap = F.unix_micros(F.col("_first.ts")) - F.unix_micros(prev["ts"])
    first_break = prev.isNotNull() & ((first_gap >= limit) | (prev["route"] == F.lit(LOGOUT)))
    summary = summary.select("*", first_break.alias("_fb"))
    summary = summary.select(
        "*",
        (F.col("_nb_chunk") + F.col("_fb").cast("int")).alias("_breaks"),
        F.coalesce(F.col("_start_chunk"), F.when(F.col("_fb"), F.col("_first"))).alias("_start_any"))
    return summary.select(
        part, *keys,
        (F.lit(1) + F.coalesce(F.sum("_breaks").over(earlier), F.lit(0)) +
         F.col("_fb").cast("int")).alias("_base_no"),
        F.when(F.col("_fb"), F.col("_first"))
         .otherwise(F.last("_start_any", ignorenulls=True).over(earlier)).alias("_start_first"),
        F.last("_login_chunk", ignorenulls=True).over(earlier).alias("_login_carried"))


def session_numbers(sessionized: DataFrame) -> DataFrame:
    return sessionized.select("seq", "session_id", "ts", "route", "session_no")


def attach_session_user(sessionized: DataFrame) -> DataFrame:
    return sessionized.select("seq", "session_id", "session_no",
                              F.col("session_user_id").alias("user_id"),
                              F.col("session_role").alias("role"))


def decide_access(guard: Column, user_id: Column, role: Column) -> Column:
    """'allow', 'login_required' or 'access_denied' for a route's guard and the session user."""
    anonymous = user_id.isNull()
    return (F.when(guard == F.lit("none"), F.lit("allow"))
            .when(anonymous, F.lit("login_required"))
            .when(guard == F.lit("login"), F.lit("allow"))
            .when(role == F.lit("admin"), F.lit("allow"))
            .otherwise(F.lit("access_denied")))


def authorize_requests(sessionized: DataFrame, guards: DataFrame) -> DataFrame:
    """Access decision of every request under the route guards (unlisted routes: 'none')."""
    policy = guards.select("route", F.col("guard").alias("_guard"))
    joined = sessionized.join(policy, "route", "left")
    guard = F.coalesce(F.col("_guard"), F.lit("none"))
    return joined.select(
        "seq", "session_id", "session_no", "route",
        F.col("session_user_id").alias("user_id"), F.col("session_role").alias("role"),
        guard.alias("guard"),
        decide_access(guard, F.col("session_user_id"), F.col("session_role")).alias("decision"),
        "product_id")


def access_decision_counts(authorized: DataFrame) -> DataFrame:
    return (authorized.groupBy("route", "decision")
            .agg(F.first("guard").alias("guard"), F.count(F.lit(1)).alias("requests"))
            .select("route", "decision", "guard", "requests"))


def unguarded_product_writes(authorized: DataFrame) -> DataFrame:
    """Allowed product writes without an administrator logged in."""
    not_admin = F.col("user_id").isNull() | (F.col("role") != F.lit("admin")) | F.col("role").isNull()
    return (authorized.filter(F.col("route").isin(PRODUCT_WRITES) &
                              (F.col("decision") == F.lit("allow")) & not_admin)
            .select("seq", "session_id", "session_no", "route", "product_id", "user_id", "role"))


def landing_routes(events: DataFrame) -> DataFrame:
    logins = one_per_delivery(events.filter(is_successful_login()))
    return logins.select("seq", "user_id", "role", fx.landing_page("role").alias("landing"))


def session_summary(sessionized: DataFrame) -> DataFrame:
    """One row per session: span, events, logins, last user and how it ended."""
    at = F.struct("ts", "seq")
    per = sessionized.groupBy("session_id", "session_no").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(is_successful_login(), 1)).alias("logins"),
        F.max_by("user_id", F.when(is_successful_login(), at)).alias("last_user_id"),
        F.max_by("route", at).alias("_last_route"))
    latest = sessionized.groupBy("session_id").agg(F.max("session_no").alias("_latest"))
    joined = per.join(latest, "session_id")
    ended = (F.when(F.col("_last_route") == F.lit(LOGOUT), F.lit("logout"))
             .when(F.col("session_no") < F.col("_latest"), F.lit("timeout"))
             .otherwise(F.lit("open")))
    return joined.select("session_id", "session_no", "first_ts", "last_ts", "events", "logins",
                         "last_user_id", ended.alias("ended_by"))


def user_login_activity(sessionized: DataFrame) -> DataFrame:
    """Per account: successful logins, sessions logged into, first/last login and roles seen."""
    logins = sessionized.filter(is_successful_login())
    return logins.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("logins"),
        F.countDistinct("session_id", "session_no").alias("sessions"),
        F.min("ts").alias("first_login"), F.max("ts").alias("last_login"),
        F.array_sort(F.collect_set("role")).alias("roles"))


def refused_anonymous_adds(sessionized: DataFrame) -> DataFrame:
    """Add-to-cart requests refused because nobody was logged in to the session."""
    refused = sessionized.filter((F.col("route") == F.lit(ADD_TO_CART)) &
                                 F.col("session_user_id").isNull())
    return refused.select("seq", "session_id", "session_no", "ts", "product_id",
                          fx.cart_quantity("quantity_raw").alias("quantity"))


def allowed_adds(sessionized: DataFrame) -> DataFrame:
    """Add-to-cart requests made with a logged-in session user (others are refused)."""
    return sessionized.filter((F.col("route") == F.lit(ADD_TO_CART)) &
                              F.col("session_user_id").isNotNull())


def price_session_adds(adds: DataFrame, products: DataFrame) -> DataFrame:
    """Allowed adds whose product exists, priced from the current catalogue."""
    cat = products.select("product_id", *carts.PRODUCT_COPY)
    priced = adds.join(cat, "product_id", "inner")
    return priced.select("seq", "session_id", "session_no", "ts", "session_user_id", "product_id",
                         *carts.PRODUCT_COPY,
                         fx.cart_quantity("quantity_raw").alias("quantity"))


def cart_activity_by_day(priced: DataFrame) -> DataFrame:
    """Accepted cart lines per calendar day (UTC) of the request: lines, carts, units, value."""
    return priced.groupBy(fx.utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("session_id", "session_no").alias("carts"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(fx.line_total("price", "quantity")).cast("decimal(38,2)").alias("value"))


def replay_cart_lines(priced: DataFrame) -> DataFrame:
    """Number each session's cart lines in event order, with line totals."""
    numbered = ordered.row_numbers(priced, ["session_id", "session_no"], ORDER, "line_no")
    return numbered.select("seq", "session_id", "session_no", "line_no", "product_id",
                           *carts.PRODUCT_COPY, "quantity",
                           fx.line_total("price", "quantity").alias("line_total"))


def replay_carts(sessionized: DataFrame, priced: DataFrame) -> DataFrame:
    """One cart per session, empty carts included: lines, subtotal, total, is_empty."""
    keys = sessionized.select("session_id", "session_no",
                              F.lit(None).cast("decimal(38,2)").alias("_value"),
                              F.lit(0).alias("_line"))
    lines = priced.select("session_id", "session_no",
                          fx.line_total("price", "quantity").alias("_value"),
                          F.lit(1).alias("_line"))
    agg = keys.unionByName(lines).groupBy("session_id", "session_no").agg(
        F.sum("_line").cast("bigint").alias("item_count"),
        F.coalesce(F.sum("_value"), F.lit(0)).cast("decimal(38,2)").alias("subtotal"))
    return agg.select("session_id", "session_no", "item_count", "subtotal",
                      F.col("subtotal").alias("total"),
                      (F.col("item_count") == 0).alias("is_empty"))


def session_cart_contents(lines: DataFrame) -> DataFrame:
    """Each session's cart lines as one array ordered by line number."""
    line = F.struct("line_no", "product_id", "product_name", "price", "quantity", "line_total")
    return lines.groupBy("session_id", "session_no").agg(
        F.array_sort(F.collect_list(line)).alias("lines"))
