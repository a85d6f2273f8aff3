"""The relational replays equal plain sequential models (one command or event
at a time) on the odd tables: nulls, repeated deliveries, repeated keys."""

from decimal import Decimal

import duckdb
import pytest

from basketry.plans import changes, sessions
from basketry.operators import sessions as session_ops
from tests.oracle import data_dir

FIELDS = ["product_name", "quantity", "price", "category", "image"]
PATCHABLE = {"product_name", "price", "category", "image"}


def _rows(sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    cur = con.sql(sql)
    return [dict(zip(cur.columns, r)) for r in cur.fetchall()]


def replay_model(root):
    products = _rows(f"SELECT * FROM '{root}/products.parquet'")
    commands = {r["seq"]: r for r in _rows(f"SELECT * FROM '{root}/product_changes.parquet'")}
    return apply_log(products, commands)


def apply_log(products, commands):
    """Apply the commands one at a time, in seq order, to a dict of products."""
    table = {p["product_id"]: {f: p[f] for f in FIELDS} for p in products}
    last_id = max([p["product_id"] for p in products] or [0])
    results = {}
    for seq in sorted(commands):
        c = commands[seq]
        op, pid = c["op"], c["product_id"]
        if op == "insert":
            last_id += 1
            table[last_id] = {f: c[f] for f in FIELDS}
            results[seq] = ("ok", 1, 1)
            continue
        sets = set()
        if op == "patch":
            sets = set(c["set_fields"] or []) & PATCHABLE
            if pid is None:
                results[seq] = ("error", 0, 0)
                continue
            if not sets:
                results[seq] = ("empty_patch", 0, 0)
                continue
        if pid not in table:
            results[seq] = ("not_found", 0, 0)
            continue
        if op == "delete":
            del table[pid]
            results[seq] = ("ok", 1, 1)
            continue
        row = table[pid]
        before = dict(row)
        if op == "update":
            row.update(product_name=c["product_name"], quantity=c["quantity"], price=c["price"],
                       image=c["image"] if c["image"] is not None else c["current_image"])
        else:
            for f in sets:
                row[f] = c[f]
        results[seq] = ("ok", 1, int(row != before))
    return table, results


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_command_log_replay_matches_sequential_model(spark, scale):
    root = data_dir(scale)
    table, results = replay_model(root)
    replay = changes.Replay.of(spark, root)
    got = {r.product_id: {f: r[f] for f in FIELDS} for r in replay.final().collect()}
    assert got == table
    got_results = {r.seq: (r.status, r.affected, r.changed) for r in replay.results().collect()}
    assert got_results == results


def sessions_model(root, ttl_us):
    events = {r["seq"]: r for r in _rows(f"SELECT * FROM '{root}/session_events.parquet'")}
    prices = {r["product_id"]: r["price"] for r in _rows(f"SELECT * FROM '{root}/products.parquet'")}
    by_session = {}
    for e in events.values():
        by_session.setdefault(e["session_id"], []).append(e)
    numbered, carts = {}, {}
    for sid, evs in by_session.items():
        evs.sort(key=lambda e: (e["ts"], e["seq"]))
        sno, user, prev = 0, None, None
        for e in evs:
            gap = None if prev is None else (e["ts"] - prev["ts"]).total_seconds() * 1e6
            if prev is None or gap >= ttl_us or prev["route"] == "GET /logout":
                sno, user = sno + 1, None
                carts[(sid, sno)] = [0, Decimal("0")]
            numbered[e["seq"]] = (sno, user)
            if e["route"] == "POST /login" and e["user_id"] is not None:
                user = e["user_id"]
            elif (e["route"] == "POST /add-to-cart/:id" and numbered[e["seq"]][1] is not None
                  and e["product_id"] in prices):
                q = _quantity(e["quantity_raw"])
                carts[(sid, sno)][0] += 1
                carts[(sid, sno)][1] += (prices[e["product_id"]] or Decimal("0")) * q
            prev = e
    return numbered, carts


def _quantity(raw):
    import re
    m = re.match(r"^[ \t\n\r\f\x0b]*([+-]?[0-9]+)", raw or "")
    if not m:
        return 1
    v = int(m.group(1))
    return 1 if v == 0 or not -(2 ** 63) <= v < 2 ** 63 else v


@pytest.mark.parametrize("ttl", ["7 days", "12 hours"])
def test_sessions_match_sequential_model(spark, ttl):
    root = data_dir("odd")
    numbered, carts = sessions_model(root, session_ops.ttl_micros(ttl))
    sess = session_ops.sessionize(spark.read.parquet(f"{root}/session_events.parquet"), ttl)
    got = {r.seq: (r.session_no, r.session_user_id) for r in sess.collect()}
    assert got == numbered
    if ttl == "7 days":
        replayed = {(r.session_id, r.session_no): [r.item_count, r.total]
                    for r in sessions.replay_carts(spark, root).collect()}
        assert replayed == carts


# ---- Generated command logs (made up for the test) against the same model.

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from basketry.operators import changes as change_ops
from basketry.sources import schemas

names = st.sampled_from([None, "", " pad ", "Milk", "milk"])
prices = st.sampled_from([None, Decimal("0.00"), Decimal("1.50"), Decimal("2.00")])
quantities = st.sampled_from([None, -1, 0, 5])
texts = st.sampled_from([None, "", "a.png", "b.png"])
fields = st.one_of(st.none(), st.lists(st.sampled_from(
    ["product_name", "price", "category", "image", "quantity", "colour"]), max_size=4))
command = st.tuples(st.sampled_from(["insert", "update", "patch", "delete"]),
                    st.one_of(st.none(), st.integers(1, 12)), names, quantities, prices,
                    texts, texts, texts, fields)
product = st.tuples(names, quantities, prices, texts, texts)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(product, max_size=6), st.lists(command, min_size=1, max_size=25))
def test_generated_logs_match_sequential_model(spark, catalogue, log):
    products = [(i + 1, *p) for i, p in enumerate(catalogue)]
    commands = []
    for k, (op, pid, name, qty, price, cat, image, current, sets) in enumerate(log):
        commands.append((10 * (k + 1), op, None if op == "insert" else pid, name, qty, price, cat,
                         image, current if op == "update" else None,
                         sets if op == "patch" else None))
    commands.append(commands[0])  # a repeated delivery
    prod_df = spark.createDataFrame(products, schemas.PRODUCTS)
    cmd_df = change_ops.distinct_commands(spark.createDataFrame(commands, schemas.PRODUCT_CHANGES))
    replay = changes.Replay(prod_df, cmd_df)
    cols = ["seq", "op", "product_id", "product_name", "quantity", "price", "category", "image",
            "current_image", "set_fields"]
    table, results = apply_log([dict(zip(["product_id"] + FIELDS, p)) for p in products],
                               {c[0]: dict(zip(cols, c)) for c in commands})
    got = {r.product_id: {f: r[f] for f in FIELDS} for r in replay.final().collect()}
    assert got == table
    got_results = {r.seq: (r.status, r.affected, r.changed) for r in replay.results().collect()}
    assert got_results == results
