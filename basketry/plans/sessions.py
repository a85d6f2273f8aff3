"""Request-log jobs: sessions, session users, access decisions and replayed carts.
See :mod:`basketry.plans.carts` for conventions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import ordered, sessions
from basketry.plans.carts import QUANTITY_SQL
from basketry.session import scratch_path
from basketry.sources import read_table, write_tables
from basketry.operators.deliveries import one_per_delivery


# What the sessions and their users follow from, and what only adds and writes need.
EVENT_COLUMNS = ["session_id", "seq", "ts", "route", "user_id", "role"]
REQUEST_COLUMNS = ["product_id", "quantity_raw"]


def sessionized_log(spark: SparkSession, root: str, ttl: str = sessions.DEFAULT_TTL,
                    extra: Sequence[str] = ()) -> DataFrame:
    """Every request with its session and account, and the ``extra`` columns of the log."""
    # Columns that nobody needs would be compared, shuffled and kept all the same.
    events = read_table(spark, root, "session_events").select(*EVENT_COLUMNS, *extra)
    return sessions.sessionize(events, ttl)


def sessionized_sql(ttl: str = sessions.DEFAULT_TTL) -> str:
    """Every distinct event with session_no, session_user_id and session_role."""
    limit = sessions.ttl_micros(ttl)
    return f"""
WITH e AS (SELECT DISTINCT * FROM session_events),
l AS (SELECT *, lag(ts) OVER w AS prev_ts, lag(route) OVER w AS prev_route
      FROM e WINDOW w AS (PARTITION BY session_id ORDER BY ts, seq)),
b AS (SELECT *, CASE WHEN prev_ts IS NOT NULL AND (epoch_us(ts) - epoch_us(prev_ts) >= {limit}
                     OR prev_route = 'GET /logout') THEN 1 ELSE 0 END AS brk FROM l),
s AS (SELECT *, CAST(1 + sum(brk) OVER (PARTITION BY session_id ORDER BY ts, seq
                     ROWS UNBOUNDED PRECEDING) AS INTEGER) AS session_no FROM b),
u AS (SELECT *, last_value(CASE WHEN route = 'POST /login' AND user_id IS NOT NULL
                     THEN struct_pack(uid := user_id, r := role) END IGNORE NULLS)
                OVER (PARTITION BY session_id, session_no ORDER BY ts, seq
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS su FROM s)
SELECT session_id, seq, ts, route, user_id, role, product_id, quantity_raw, session_no,
       su.uid AS session_user_id, su.r AS session_role FROM u
"""


SESSIONIZED_SQL = sessionized_sql()


def sessionize(spark: SparkSession, root: str, ttl: str = sessions.DEFAULT_TTL) -> DataFrame:
    """Number the sessions of each browser session (logout or ttl of inactivity ends one)."""
    return sessions.session_numbers(sessionized_log(spark, root, ttl))


SESSIONIZE_SQL = f"SELECT seq, session_id, ts, route, session_no FROM ({SESSIONIZED_SQL}) s"


def attach_session_user(spark: SparkSession, root: str) -> DataFrame:
    """The account logged in for each request's session at that moment."""
    return sessions.attach_session_user(sessionized_log(spark, root))


ATTACH_SESSION_USER_SQL = (f"SELECT seq, session_id, session_no, session_user_id AS user_id, "
                           f"session_role AS role FROM ({SESSIONIZED_SQL}) s")


def _authorized(spark: SparkSession, root: str) -> DataFrame:
    return sessions.authorize_requests(sessionized_log(spark, root, extra=["product_id"]),
                                       read_table(spark, root, "route_guards"))


AUTHORIZED_SQL = f"""
SELECT s.seq, s.session_id, s.session_no, s.route, s.session_user_id AS user_id,
       s.session_role AS role, coalesce(g.guard, 'none') AS guard,
       CASE WHEN coalesce(g.guard, 'none') = 'none' THEN 'allow'
            WHEN s.session_user_id IS NULL THEN 'login_required'
            WHEN g.guard = 'login' THEN 'allow'
            WHEN s.session_role = 'admin' THEN 'allow'
            ELSE 'access_denied' END AS decision,
       s.product_id
FROM ({SESSIONIZED_SQL}) s LEFT JOIN route_guards g ON s.route = g.route
"""


def authorize_requests(spark: SparkSession, root: str) -> DataFrame:
    """Whether the guards allowed each logged request, demanded a login, or denied it."""
    return _authorized(spark, root).drop("product_id")


AUTHORIZE_REQUESTS_SQL = (f"SELECT seq, session_id, session_no, route, user_id, role, guard, "
                          f"decision FROM ({AUTHORIZED_SQL}) a")


def access_decision_counts(spark: SparkSession, root: str) -> DataFrame:
    """Logged requests per route and access decision."""
    return sessions.access_decision_counts(_authorized(spark, root))


ACCESS_DECISION_COUNTS_SQL = (f"SELECT route, decision, any_value(guard) AS guard, "
                              f"count(DISTINCT seq) AS requests FROM ({AUTHORIZED_SQL}) a "
                              f"GROUP BY route, decision")


def unguarded_product_writes(spark: SparkSession, root: str) -> DataFrame:
    """Product writes let through without an administrator logged in."""
    return sessions.unguarded_product_writes(_authorized(spark, root))


UNGUARDED_PRODUCT_WRITES_SQL = f"""
SELECT seq, session_id, session_no, route, product_id, user_id, role FROM ({AUTHORIZED_SQL}) a
WHERE route IN ('POST /addProduct', 'POST /updateProduct/:id', 'GET /deleteProduct/:id')
  AND decision = 'allow' AND (user_id IS NULL OR role IS NULL OR role <> 'admin')
"""


def landing_routes(spark: SparkSession, root: str) -> DataFrame:
    """The page each successful login lands on."""
    return sessions.landing_routes(read_table(spark, root, "session_events"))


LANDING_ROUTES_SQL = """
SELECT DISTINCT seq, user_id, role,
       CASE WHEN role = 'user' THEN '/shopping' ELSE '/inventory' END AS landing
FROM session_events WHERE route = 'POST /login' AND user_id IS NOT NULL
"""


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """Every session's span, activity, last user and how it ended."""
    return sessions.session_summary(ordered.keep(sessionized_log(spark, root)))


SESSION_SUMMARY_SQL = f"""
WITH g AS (
  SELECT session_id, session_no, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS events,
         count(*) FILTER (WHERE route = 'POST /login' AND user_id IS NOT NULL) AS logins,
         arg_max(user_id, struct_pack(t := ts, s := seq))
             FILTER (WHERE route = 'POST /login' AND user_id IS NOT NULL) AS last_user_id,
         arg_max(route, struct_pack(t := ts, s := seq)) AS last_route
  FROM ({SESSIONIZED_SQL}) s GROUP BY session_id, session_no)
SELECT session_id, session_no, first_ts, last_ts, events, logins, last_user_id,
       CASE WHEN last_route = 'GET /logout' THEN 'logout'
            WHEN session_no < max(session_no) OVER (PARTITION BY session_id) THEN 'timeout'
            ELSE 'open' END AS ended_by
FROM g
"""


def user_login_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per account: successful logins, sessions used, first and last login, roles seen."""
    return sessions.user_login_activity(sessionized_log(spark, root))


USER_LOGIN_ACTIVITY_SQL = f"""
SELECT user_id, count(*) AS logins,
       count(DISTINCT session_id || ':' || CAST(session_no AS VARCHAR)) AS sessions,
       min(ts) AS first_login, max(ts) AS last_login,
       coalesce(list_sort(list(DISTINCT role) FILTER (WHERE role IS NOT NULL)), []) AS roles
FROM ({SESSIONIZED_SQL}) s WHERE route = 'POST /login' AND user_id IS NOT NULL
GROUP BY user_id
"""


def deduplicate_request_log_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(log with one row per seq, one-row report of how many repeated rows were removed)."""
    events = read_table(spark, root, "session_events")
    clean = one_per_delivery(events)
    report = (events.groupBy("seq").agg(F.count(F.lit(1)).alias("_n"))
                    .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint")
                         .alias("removed_rows")))
    return clean, report


def deduplicate_request_log(spark: SparkSession, root: str) -> DataFrame:
    """Write the request log back without repeated deliveries, sorted by seq.

    The clean log and a report of removed rows go to a fresh folder below the
    checkpoint root; the written log is returned.
    """
    clean, report = deduplicate_request_log_tables(spark, root)
    out = scratch_path(spark, "request-log")
    paths = write_tables({"report": (report, f"{out}/dedup_report"),
                          "log": (clean.orderBy("seq"), f"{out}/session_events")})
    return spark.read.parquet(paths["log"])


DEDUPLICATE_REQUEST_LOG_SQL = "SELECT DISTINCT * FROM session_events"


def _priced(spark: SparkSession, root: str, sess: DataFrame) -> DataFrame:
    return sessions.price_session_adds(sessions.allowed_adds(sess), read_table(spark, root, "products"))


def accepted_adds(spark: SparkSession, root: str) -> DataFrame:
    """The request log's accepted adds with product, price and account, for jobs that need nothing else."""
    return _priced(spark, root, sessionized_log(spark, root, extra=REQUEST_COLUMNS))


def replayed_adds(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(sessionized log, its accepted adds with product, price and account)."""
    # Every session and the priced adds both come from the sessionized log:
    # persist it so the ordered scan runs once.
    sess = sessionized_log(spark, root, extra=REQUEST_COLUMNS).persist()
    return sess, _priced(spark, root, sess)


REPLAY_LINES_SQL = f"""
SELECT s.seq, s.session_id, s.session_no,
       CAST(row_number() OVER (PARTITION BY s.session_id, s.session_no ORDER BY s.ts, s.seq)
            AS INTEGER) AS line_no,
       p.product_id, p.product_name, p.price, p.image, {QUANTITY_SQL} AS quantity,
       CAST(coalesce(p.price, 0) * {QUANTITY_SQL} AS DECIMAL(38,2)) AS line_total
FROM ({SESSIONIZED_SQL}) s JOIN products p ON s.product_id = p.product_id
WHERE s.route = 'POST /add-to-cart/:id' AND s.session_user_id IS NOT NULL
"""


def replay_carts(spark: SparkSession, root: str) -> DataFrame:
    """Each session's cart rebuilt from the request log and totalled."""
    sess, priced = replayed_adds(spark, root)
    return sessions.replay_carts(sess, priced)


def replay_carts_sql(lines_sql: str, sessionized: str = SESSIONIZED_SQL) -> str:
    return f"""
SELECT k.session_id, k.session_no, count(l.seq) AS item_count,
       CAST(coalesce(sum(l.line_total), 0) AS DECIMAL(38,2)) AS subtotal,
       CAST(coalesce(sum(l.line_total), 0) AS DECIMAL(38,2)) AS total,
       count(l.seq) = 0 AS is_empty
FROM (SELECT DISTINCT session_id, session_no FROM ({sessionized}) s) k
LEFT JOIN ({lines_sql}) l ON k.session_id = l.session_id AND k.session_no = l.session_no
GROUP BY k.session_id, k.session_no
"""


REPLAY_CARTS_SQL = replay_carts_sql(REPLAY_LINES_SQL)


def replay_cart_lines(spark: SparkSession, root: str) -> DataFrame:
    """The cart lines the request log produces, numbered within each session."""
    return sessions.replay_cart_lines(accepted_adds(spark, root))


REPLAY_CART_LINES_SQL = REPLAY_LINES_SQL


def session_cart_contents(spark: SparkSession, root: str) -> DataFrame:
    """Each session's cart as one ordered list of lines."""
    return sessions.session_cart_contents(sessions.replay_cart_lines(accepted_adds(spark, root)))


SESSION_CART_CONTENTS_SQL = f"""
SELECT session_id, session_no,
       list(struct_pack(line_no := line_no, product_id := product_id,
                        product_name := product_name, price := price, quantity := quantity,
                        line_total := line_total) ORDER BY line_no) AS lines
FROM ({REPLAY_LINES_SQL}) l GROUP BY session_id, session_no
"""


def refused_anonymous_adds(spark: SparkSession, root: str) -> DataFrame:
    """Add-to-cart requests the login guard refused because no user was logged in."""
    return sessions.refused_anonymous_adds(sessionized_log(spark, root, extra=REQUEST_COLUMNS))


REFUSED_ANONYMOUS_ADDS_SQL = f"""
SELECT seq, session_id, session_no, ts, product_id, {QUANTITY_SQL} AS quantity
FROM ({SESSIONIZED_SQL}) s
WHERE route = 'POST /add-to-cart/:id' AND session_user_id IS NULL
"""


def cart_activity_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Accepted cart lines, carts, units and value per day of the request log."""
    return sessions.cart_activity_by_day(accepted_adds(spark, root))


CART_ACTIVITY_BY_DAY_SQL = f"""
SELECT CAST(s.ts AS DATE) AS day, count(*) AS lines,
       count(DISTINCT s.session_id || ':' || CAST(s.session_no AS VARCHAR)) AS carts,
       CAST(sum({QUANTITY_SQL}) AS BIGINT) AS units,
       CAST(sum(coalesce(p.price, 0) * {QUANTITY_SQL}) AS DECIMAL(38,2)) AS value
FROM ({SESSIONIZED_SQL}) s JOIN products p ON s.product_id = p.product_id
WHERE s.route = 'POST /add-to-cart/:id' AND s.session_user_id IS NOT NULL
GROUP BY 1
"""
