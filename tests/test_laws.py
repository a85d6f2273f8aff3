"""Laws that must hold between jobs, and a property test of session numbering
on generated request logs (made up for the test) at several chunk counts."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketry.operators import sessions as session_ops
from basketry.plans import carts
from basketry.sources import schemas
from tests.oracle import data_dir


def test_accepted_plus_rejected_is_every_add(spark):
    root = data_dir("odd")
    accepted = {r.seq for r in carts.price_cart_adds(spark, root).select("seq").collect()}
    rejected = {r.seq for r in carts.rejected_cart_adds(spark, root).select("seq").collect()}
    every = {r.seq for r in spark.read.parquet(f"{root}/cart_adds.parquet").select("seq").collect()}
    assert accepted.isdisjoint(rejected) and accepted | rejected == every


def test_merged_totals_equal_plain_totals(spark):
    root = data_dir("odd")
    plain = dict(carts.cart_summary_tables(spark, root)[0].select("session_id", "total").collect())
    merged = dict(carts.merged_cart_summary(spark, root).select("session_id", "total").collect())
    assert plain == merged


ROUTES = ["POST /login", "GET /logout", "GET /cart", "POST /add-to-cart/:id", "GET /shopping"]
START = dt.datetime(2026, 2, 1)

event = st.tuples(st.sampled_from(["a", "b", "hot", "hot", "hot"]),
                  st.integers(0, 60 * 24 * 20),        # minute of the event
                  st.sampled_from(ROUTES),
                  st.one_of(st.none(), st.integers(1, 3)))


def _model(rows, ttl_us):
    out, by = {}, {}
    for r in rows:
        by.setdefault(r[0], []).append(r)
    for sid, evs in by.items():
        evs.sort(key=lambda e: (e[2], e[1]))
        sno, user, prev = 0, None, None
        for e in evs:
            if prev is None or (e[2] - prev[2]).total_seconds() * 1e6 >= ttl_us or prev[3] == "GET /logout":
                sno, user = sno + 1, None
            out[e[1]] = (sno, user)
            if e[3] == "POST /login" and e[4] is not None:
                user = e[4]
            prev = e
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(event, min_size=1, max_size=60), st.sampled_from([1, 3, 7]),
       st.sampled_from(["12 hours", "7 days"]))
def test_sessionize_matches_model_on_generated_logs(spark, events, parts, ttl):
    rows = []
    for i, (sid, minute, route, user) in enumerate(events):
        login_user = user if route == "POST /login" else None
        rows.append((sid, 1000 + i, START + dt.timedelta(minutes=minute), route, login_user,
                     None if login_user is None else "user", None, None))
    rows.append(rows[0])  # a repeated delivery
    df = spark.createDataFrame(rows, schemas.SESSION_EVENTS)
    got = session_ops.sessionize(df, ttl, partitions=parts)
    result = {r.seq: (r.session_no, r.session_user_id) for r in got.collect()}
    assert result == _model(list({r[1]: r for r in rows}.values()), session_ops.ttl_micros(ttl))
