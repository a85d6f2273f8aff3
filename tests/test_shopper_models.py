"""Stock, shopper paths, scores and basket pairs equal plain sequential models that
take one request at a time, on the odd tables and on small ones made up here."""

import tempfile
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import duckdb
import pytest

from basketry.operators import baskets, stock
from basketry.plans import behaviour
from basketry.plans import stock as stock_jobs
from tests.oracle import data_dir
from tests.tables import minute, write_tables
from tests.test_models import _quantity, _rows, sessions_model
from tests.test_plans import plan

WEEK = 7 * 86400 * 1_000_000
ADD, LOGIN, LOGOUT = "POST /add-to-cart/:id", "POST /login", "GET /logout"


def requests(root):
    """Requests in order, each with its session, the account before it and, if it fills the cart, a value."""
    numbered, _ = sessions_model(root, WEEK)
    events = {r["seq"]: r for r in _rows(f"SELECT * FROM '{root}/session_events.parquet'")}
    prices = {r["product_id"]: r["price"] for r in _rows(f"SELECT * FROM '{root}/products.parquet'")}
    for e in sorted(events.values(), key=lambda e: (e["ts"], e["seq"])):
        e["ts"] = e["ts"].replace(tzinfo=None)
        number, user = numbered[e["seq"]]
        value = None
        if e["route"] == ADD and user is not None and e["product_id"] in prices:
            value = (prices[e["product_id"]] or Decimal(0)) * _quantity(e["quantity_raw"])
        yield e, (e["session_id"], number), user, value


def walk(root):
    """Funnel, exposed carts and account figures, request by request."""
    step, day, carts, exposed = {}, {}, defaultdict(list), {}
    accounts = {}
    for e, session, user, value in requests(root):
        day.setdefault(session, e["ts"].date())
        login = e["route"] == LOGIN and e["user_id"] is not None
        reached = (2 if login else 3 if e["route"] == "GET /shopping" else 4 if value is not None
                   else 5 if e["route"] == "GET /cart" else 0)
        at = step.setdefault(session, 1)
        step[session] = reached if reached == at + 1 else at
        if value is not None:
            carts[session].append((user, value))
            last, used, total = accounts.get(user, (e["ts"], set(), Decimal(0)))
            accounts[user] = (max(last, e["ts"]), used | {session}, total + value)
        if login and user is not None and user != e["user_id"]:
            foreign = [v for owner, v in carts[session] if owner != e["user_id"]]
            if foreign:
                exposed[e["seq"]] = (*session, user, e["user_id"], len(foreign), sum(foreign))
    funnel = Counter((day[s], i) for s, reached in step.items() for i in range(1, reached + 1))
    figures = {u: (last, len(used), total) for u, (last, used, total) in accounts.items()}
    return funnel, exposed, figures


def made_up(spark):
    """One session that changes accounts and skips steps, a shared kiosk and an idle visitor."""
    log = [("a", 0, "GET /shopping", None), ("a", 1, LOGIN, 1), ("a", 2, ADD, None), ("a", 3, "GET /shopping", None),
           ("a", 4, ADD, None), ("a", 5, LOGIN, 2), ("a", 6, ADD, None), ("a", 7, LOGIN, 1), ("a", 7, "GET /cart", None),
           ("a", 8, LOGIN, 1), ("a", 9, LOGOUT, None), ("a", 10, LOGIN, 2), ("a", 11, ADD, None), ("b", 3, "GET /", None)]
    log += [("k", 20 + i, *r) for i, r in enumerate(
        [(LOGIN, 3), ("GET /shopping", None)] + [(ADD, None), (LOGIN, 4), (ADD, None), (LOGIN, 3)] * 30)]
    events = [(s, i, minute(m), route, user, "user" if user else None, 1 + i % 3 if route == ADD else None,
               str(i % 4) if route == ADD else None) for i, (s, m, route, user) in enumerate(log)]
    products = [(i, f"p{i}", 9, Decimal(i), None, None) for i in (1, 2)]
    return write_tables(spark, {"session_events": events + events[:4], "products": products})


@pytest.mark.parametrize("scale", ["odd", "made up"])
def test_shopper_jobs_match_sequential_model(spark, scale):
    root = made_up(spark) if scale == "made up" else data_dir(scale)
    funnel, exposed, figures = walk(root if scale == "odd" else _merged(root))
    got = behaviour.shopping_funnel(spark, root).collect()
    assert {(r.day, r.step): r.sessions for r in got if r.sessions} == funnel
    assert len(got) == 5 * len({r.day for r in got})
    assert all(r.share == r.sessions / funnel[r.day, 1] for r in got)
    assert {r.seq: tuple(r)[1:] for r in behaviour.inherited_carts(spark, root).collect()} == exposed
    scores = behaviour.score_customers(spark, root).collect()
    assert {r.user_id: (r.last_add, r.carts, r.value) for r in scores} == figures
    for i, name in enumerate(["recency_score", "frequency_score", "value_score"]):
        for r in scores:
            lower = sum(f[i] < figures[r.user_id][i] for f in figures.values())
            assert r[name] == 1 + 5 * lower // len(figures)


def _merged(root):
    """The made-up tables as single files, as the model reads them."""
    folder = tempfile.mkdtemp(prefix="basketry-model-")
    for name in ("session_events", "products"):
        duckdb.sql(f"COPY (FROM '{root}/{name}.parquet/*.parquet') TO '{folder}/{name}.parquet'")
    return folder


def serve(adds, units):
    """Hand out units one add at a time."""
    left = {p: max(n or 0, 0) for p, n in units.items()}
    for seq, product, quantity in sorted(adds):
        served = min(max(quantity, 0), left[product])
        left[product] -= served
        yield seq, served, max(quantity, 0) - served


def test_stock_is_served_in_order(spark):
    most = 2 ** 63 - 1
    adds = [(1, "s", 1, 5), (2, "t", 1, -3), (3, "s", 1, 20), (4, "s", 1, 2), (5, "s", 2, most), (6, "t", 2, most),
            (7, "t", 2, most), (8, "s", 3, 1), (9, "s", 4, -most - 1)]
    units = {1: 8, 2: 2 ** 31 - 1, 3: None, 4: -1}
    priced = spark.createDataFrame(adds, "seq long, session_id string, product_id long, quantity long")
    products = spark.createDataFrame(list(units.items()), "product_id long, quantity int")
    got = stock.allocate_stock(priced, products)
    want = list(serve([(a[0], a[2], a[3]) for a in adds], units))
    assert sorted((r.seq, r.served, r.short) for r in got.collect()) == want
    short = Counter()
    for (_, _, product, _), (_, _, missing) in zip(adds, want):
        short[product] += missing
    assert {r.product_id: int(r.units_short) for r in stock.reorder_list(got).collect()} == +short


def test_one_hot_product_is_spread_over_tasks(spark):
    adds = spark.range(20_000).selectExpr("id as seq", "'s' as session_id", "7L as product_id", "1L as quantity")
    products = spark.createDataFrame([(7, 12_345)], "product_id long, quantity int")
    got = stock.allocate_stock(adds, products)
    assert got.agg({"served": "sum"}).first()[0] == 12_345
    windows = [line for line in plan(got).split("\n") if "Window [" in line]
    assert windows and all("_chunk" in w for w in windows)


def test_stock_job_returns_every_accepted_add(spark):
    root = data_dir("odd")
    units = {r["product_id"]: r["quantity"] for r in _rows(f"SELECT * FROM '{root}/products.parquet'")}
    adds = {(r["seq"], r["product_id"], _quantity(r["quantity_raw"]))
            for r in _rows(f"SELECT * FROM '{root}/cart_adds.parquet'") if r["product_id"] in units}
    got = stock_jobs.allocate_stock(spark, root).collect()
    assert sorted((r.seq, r.served, r.short) for r in got) == list(serve(adds, units))


@pytest.mark.parametrize("block", [3, 500])
def test_pairs_match_plain_counting(spark, block, monkeypatch):
    """Some carts hold most products, so that they would give nearly all pairs."""
    carts = {f"c{i}": [p for p in range(1, 40) if (p * (i + 3)) % 7 < 1 + i % 3] for i in range(25)}
    carts |= {f"big{i}": list(range(1, 40 - i)) for i in range(6)}
    monkeypatch.setattr(baskets.pairs_within, "__defaults__", (block,))
    rows = [(s, p) for s, held in carts.items() for p in held] * 2
    priced = spark.createDataFrame(rows, "session_id string, product_id long")
    for least in (1, 5, 9):
        found = Counter(pair for held in carts.values() for pair in combinations(sorted(held), 2))
        single = Counter(p for held in carts.values() for p in held)
        want = {pair: (n, single[pair[0]], single[pair[1]]) for pair, n in found.items() if n >= least}
        got = baskets.products_bought_together(priced, least).collect()
        assert {(r.product_a, r.product_b): (r.carts_both, r.carts_a, r.carts_b) for r in got} == want
        assert all(abs(r.lift - r.carts_both * 31 / (r.carts_a * r.carts_b)) < 1e-9 for r in got)
