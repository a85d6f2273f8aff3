"""Jobs on how shoppers behave: the path to a cart, carts passed on, scores, retention, prices.
See :mod:`basketry.plans.carts` for conventions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import behaviour, ordered
from basketry.plans.changes import REPLAY_SQL, Replay
from basketry.plans.sessions import (REPLAY_LINES_SQL, SESSIONIZED_SQL, accepted_adds, replayed_adds,
                                     sessionized_log)
from basketry.sources import read_table

# The cart lines of the request log with the account and time of each add.
OWNED_LINES_SQL = f"""
SELECT l.*, s.ts, s.session_user_id AS owner
FROM ({REPLAY_LINES_SQL}) l JOIN ({SESSIONIZED_SQL}) s ON l.seq = s.seq
"""


def shopping_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per day, how many sessions get from a visit to login, catalogue, an add and the cart page."""
    sessionized, _ = replayed_adds(spark, root)
    return behaviour.shopping_funnel(sessionized, read_table(spark, root, "products"))


SHOPPING_FUNNEL_SQL = f"""
WITH s AS ({SESSIONIZED_SQL}),
e AS (SELECT session_id, session_no, ts, seq,
             CASE WHEN route = 'POST /login' AND user_id IS NOT NULL THEN 2
                  WHEN route = 'GET /shopping' THEN 3
                  WHEN seq IN (SELECT seq FROM ({REPLAY_LINES_SQL}) l) THEN 4
                  WHEN route = 'GET /cart' THEN 5 END AS step,
             struct_pack(t := ts, s := seq) AS place FROM s),
s1 AS (SELECT session_id, session_no, min(ts) AS ts FROM e GROUP BY ALL),
s2 AS (SELECT session_id, session_no, min(place) AS place FROM e WHERE step = 2 GROUP BY ALL),
s3 AS (SELECT e.session_id, e.session_no, min(e.place) AS place FROM e JOIN s2 USING (session_id, session_no)
       WHERE step = 3 AND e.place > s2.place GROUP BY ALL),
s4 AS (SELECT e.session_id, e.session_no, min(e.place) AS place FROM e JOIN s3 USING (session_id, session_no)
       WHERE step = 4 AND e.place > s3.place GROUP BY ALL),
s5 AS (SELECT e.session_id, e.session_no, min(e.place) AS place FROM e JOIN s4 USING (session_id, session_no)
       WHERE step = 5 AND e.place > s4.place GROUP BY ALL),
r AS (SELECT session_id, session_no, 1 AS step FROM s1 UNION ALL
      SELECT session_id, session_no, 2 FROM s2 UNION ALL SELECT session_id, session_no, 3 FROM s3 UNION ALL
      SELECT session_id, session_no, 4 FROM s4 UNION ALL SELECT session_id, session_no, 5 FROM s5),
n AS (SELECT CAST(s1.ts AS DATE) AS day, r.step, count(*) AS sessions
      FROM r JOIN s1 USING (session_id, session_no) GROUP BY ALL),
k AS (SELECT * FROM (VALUES (1, 'visit'), (2, 'login'), (3, 'shopping'), (4, 'add'), (5, 'cart')) k(step, name))
SELECT v.day, k.step, k.name, coalesce(n.sessions, 0) AS sessions,
       coalesce(n.sessions, 0) / v.sessions AS share
FROM (SELECT * FROM n WHERE step = 1) v CROSS JOIN k LEFT JOIN n ON n.day = v.day AND n.step = k.step
"""


def inherited_carts(spark: SparkSession, root: str) -> DataFrame:
    """Logins that exposed another account's cart, with the lines and value they showed."""
    return behaviour.inherited_carts(*replayed_adds(spark, root))


INHERITED_CARTS_SQL = f"""
SELECT g.seq, g.session_id, g.session_no, g.session_user_id AS from_user_id, g.user_id AS to_user_id,
       count(*) AS lines, CAST(sum(l.line_total) AS DECIMAL(38,2)) AS value
FROM ({SESSIONIZED_SQL}) g JOIN ({OWNED_LINES_SQL}) l
  ON l.session_id = g.session_id AND l.session_no = g.session_no AND l.owner <> g.user_id
 AND (l.ts < g.ts OR l.ts = g.ts AND l.seq < g.seq)
WHERE g.route = 'POST /login' AND g.user_id <> g.session_user_id GROUP BY ALL
"""


def score_customers(spark: SparkSession, root: str) -> DataFrame:
    """Every shopping account's latest add, carts and value, each rated from 1 to 5."""
    return behaviour.score_customers(accepted_adds(spark, root))


SCORE_CUSTOMERS_SQL = f"""
WITH a AS (SELECT owner AS user_id, max(ts) AS last_add, count(DISTINCT (session_id, session_no)) AS carts,
                  CAST(sum(line_total) AS DECIMAL(38,2)) AS value
           FROM ({OWNED_LINES_SQL}) l GROUP BY owner)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_add) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY carts) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY value) - 1) // count(*) OVER () AS INTEGER) AS value_score
FROM a
"""


def account_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the accounts that start in each week, how many come back in every later week."""
    return behaviour.account_retention(ordered.keep(sessionized_log(spark, root)))


ACCOUNT_RETENTION_SQL = f"""
WITH s AS ({SESSIONIZED_SQL}),
a AS (SELECT DISTINCT user_id, CAST(date_trunc('week', ts) AS DATE) AS week FROM (
        SELECT session_user_id AS user_id, ts FROM s UNION ALL
        SELECT user_id, ts FROM s WHERE route = 'POST /login') r WHERE user_id IS NOT NULL),
c AS (SELECT *, min(week) OVER (PARTITION BY user_id) AS cohort_week FROM a),
n AS (SELECT cohort_week, count(DISTINCT user_id) AS accounts FROM c GROUP BY cohort_week),
z AS (SELECT CAST(date_trunc('week', max(ts)) AS DATE) AS last FROM s),
w AS (SELECT n.*, unnest(range(0, date_diff('day', cohort_week, last) // 7 + 1)) AS week_no FROM n, z)
SELECT w.cohort_week, CAST(w.week_no AS INTEGER) AS week_no, w.accounts, count(c.user_id) AS active,
       count(c.user_id) / w.accounts AS share
FROM w LEFT JOIN c ON c.cohort_week = w.cohort_week AND date_diff('day', c.cohort_week, c.week) = 7 * w.week_no
GROUP BY w.cohort_week, w.week_no, w.accounts
"""


def price_response(spark: SparkSession, root: str) -> DataFrame:
    """How often shoppers who open a product's page also buy it, at each price it has had."""
    return behaviour.price_response(ordered.keep(sessionized_log(spark, root, extra=["product_id"])),
                                    Replay.of(spark, root).version_rows())


PRICE_RESPONSE_SQL = REPLAY_SQL + f""",
s AS ({SESSIONIZED_SQL}),
r AS (SELECT s.product_id, v.price, session_id, session_no, route, v.from_seq, v.deleted
      FROM s ASOF LEFT JOIN vers v ON s.product_id = v.product_id AND s.seq > v.from_seq
      WHERE session_user_id IS NOT NULL AND route IN ('GET /product/:id', 'POST /add-to-cart/:id')),
p AS (SELECT product_id, price, session_id, session_no, bool_or(route LIKE 'GET%') AS viewed,
             bool_or(route LIKE 'POST%') AS added
      FROM r WHERE from_seq IS NOT NULL AND NOT deleted GROUP BY ALL)
SELECT product_id, price, count(*) AS viewers, count(*) FILTER (WHERE added) AS buyers,
       count(*) FILTER (WHERE added) / count(*) AS rate
FROM p WHERE viewed GROUP BY product_id, price
"""
