"""Small hand-made cases with the results the shop's rules give."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from basketry.operators import accounts as account_ops
from basketry.operators import carts as cart_ops
from basketry.plans import accounts, carts, changes, sessions
from basketry.sources import read_table
from basketry.sources.images import read_image_files
from basketry.operators import images
from tests.tables import CATALOGUE, GUARDS, d, minute, write_tables

ADDS = [("s1", 10, 1, "2"), ("s1", 20, 3, "abc"), ("s1", 30, 1, "3"), ("s1", 40, 99, "1"),
        ("s2", 50, 2, "0"), ("s2", 60, 4, "2.9"), ("s2", 70, 5, "-1"),
        ("s2", 70, 5, "-1")]  # the last add is a repeated delivery

CHANGES = [
    (25, "update", 1, "Apples", 40, d("2.00"), "grocery", None, "apples.png", None),
    (26, "patch", 2, None, None, d("0.80"), None, None, None, ["price"]),
    (27, "patch", 3, None, None, None, None, None, None, ["image"]),
    (28, "patch", 3, None, 5, None, None, None, None, ["quantity"]),
    (29, "patch", None, None, None, d("1.00"), None, None, None, ["price"]),
    (55, "delete", 4, None, None, None, None, None, None, None),
    (56, "update", 4, "Bread", 5, d("1.60"), None, None, None, None),
    (57, "insert", None, "Eggs", 12, d("2.95"), None, None, None, None),
]


@pytest.fixture(scope="module")
def shop(spark):
    return write_tables(spark, {"products": CATALOGUE, "cart_adds": ADDS,
                                "product_changes": CHANGES, "route_guards": GUARDS})


def ids(df, col="product_id"):
    return [r[0] for r in df.select(col).collect()]


def test_cart_totals(spark, shop):
    summary = {r.session_id: (r.item_count, r.total)
               for r in carts.cart_summary(spark, shop).collect()}
    assert summary == {"s1": (3, d("11.00")), "s2": (3, d("-0.45"))}
    merged = {r.session_id: (r.item_count, r.total)
              for r in carts.merged_cart_summary(spark, shop).collect()}
    assert merged == {"s1": (2, d("11.00")), "s2": (3, d("-0.45"))}
    rejected = [(r.seq, r.reason) for r in carts.rejected_cart_adds(spark, shop).collect()]
    assert rejected == [(40, "not_found")]
    lines = {r.seq: (r.line_no, r.quantity, r.line_total)
             for r in carts.cart_lines(spark, shop).collect()}
    assert lines[20] == (2, 1, d("3.50")) and lines[60] == (2, 2, d("3.00"))
    carts_ = {r.session_id: [l.seq for l in r.lines] for r in carts.collect_carts(spark, shop).collect()}
    assert carts_ == {"s1": [10, 20, 30], "s2": [50, 60, 70]}
    adds = read_table(spark, shop, "cart_adds")
    with_empty = cart_ops.cart_summary(
        cart_ops.price_cart_adds(adds, read_table(spark, shop, "products")),
        sessions=adds.unionByName(spark.createDataFrame([("s3", 90, 99, "1")], adds.schema)))
    assert {r.session_id: (r.item_count, r.is_empty) for r in with_empty.collect()} == {
        "s1": (3, False), "s2": (3, False), "s3": (0, True)}


def test_asof_cart_totals(spark, shop):
    summary = {r.session_id: (r.item_count, r.total)
               for r in changes.asof_cart_summary(spark, shop).collect()}
    assert summary == {"s1": (3, d("12.50")), "s2": (2, d("-3.45"))}
    refused = {r.seq: r.reason for r in changes.rejected_cart_adds_asof(spark, shop).collect()}
    assert refused == {40: "not_found", 60: "deleted"}


def test_product_changes(spark, shop):
    replay = changes.Replay.of(spark, shop)
    final = {r.product_id: r for r in replay.final().collect()}
    assert sorted(final) == [1, 2, 3, 5, 6, 7]
    assert (final[1].quantity, final[1].price, final[1].category, final[1].image) == \
        (40, d("2.00"), "produce", "apples.png")
    assert final[3].image is None and final[7].image is None and final[7].product_name == "Eggs"
    results = {r.seq: (r.status, r.affected, r.changed) for r in replay.results().collect()}
    assert results == {25: ("ok", 1, 1), 26: ("ok", 1, 0), 27: ("ok", 1, 1),
                       28: ("empty_patch", 0, 0), 29: ("error", 0, 0), 55: ("ok", 1, 1),
                       56: ("not_found", 0, 0), 57: ("ok", 1, 1)}
    versions = replay.versions()
    assert versions.filter("product_id = 4 AND deleted").count() == 1
    assert versions.filter("product_id = 2").count() == 1


def test_registrations_and_logins(spark):
    forms = [(1, "u1", "a@example.com", "secret1", "addr", "111", "user"),
             (2, "u2", "b@example.com", "abcdef", "addr", "222", "admin"),
             (3, "u3", "c@example.com", "abcde", "addr", "333", "user"),
             (4, "u4", "d@example.com", "abc", "addr", "", "user"),
             (5, "u5", "a@example.com", "secret1", "addr", "555", "admin"),
             (6, "u6", "e@example.com", "\U0001F600" * 3, "addr", "0", "staff")]
    root = write_tables(spark, {"users": [], "registrations": forms})
    status = dict(accounts.validate_registrations(spark, root).collect())
    assert status == {1: "ok", 2: "ok", 3: "short_password", 4: "missing_field", 5: "ok", 6: "ok"}
    users = accounts.register_users(spark, root)
    assert sorted((r.user_id, r.email) for r in users.collect()) == [
        (1, "a@example.com"), (2, "b@example.com"), (3, "a@example.com"), (4, "e@example.com")]
    assert "password" not in users.columns
    # Credentials below are made up for the test.
    attempts = [(1, "A@EXAMPLE.COM", "secret1"), (2, "b@example.com", "abcdef"),
                (3, "b@example.com", "ABCDEF"), (4, "b@example.com", ""),
                (5, "e@example.com", "\U0001F600" * 3)]
    root2 = write_tables(spark, {"users": [tuple(r) for r in users.collect()],
                                 "login_attempts": attempts})
    got = {r.seq: (r.status, r.user_id, r.landing) for r in accounts.match_logins(spark, root2).collect()}
    assert got == {1: ("ok", 1, "/shopping"), 2: ("ok", 2, "/inventory"), 3: ("invalid", None, None),
                   4: ("missing_field", None, None), 5: ("ok", 4, "/inventory")}
    strict = account_ops.match_logins(read_table(spark, root2, "login_attempts"),
                                      read_table(spark, root2, "users"), case_sensitive=True)
    assert {r.seq: r.status for r in strict.collect()}[1] == "invalid"


EVENTS = [  # one browser session; minutes from the start
    ("k", 1, minute(0), "POST /add-to-cart/:id", None, None, 1, "1"),
    ("k", 2, minute(1), "POST /login", 1, "user", None, None),
    ("k", 3, minute(2), "POST /add-to-cart/:id", None, None, 1, "2"),
    ("k", 4, minute(3), "GET /inventory", None, None, None, None),
    ("k", 5, minute(4), "POST /login", 2, "admin", None, None),
    ("k", 6, minute(5), "POST /add-to-cart/:id", None, None, 3, "1"),
    ("k", 7, minute(6), "GET /logout", None, None, None, None),
    ("k", 8, minute(7), "GET /deleteProduct/:id", None, None, 4, None),
    ("k", 9, minute(8), "POST /login", 1, "user", None, None),
    ("k", 10, minute(10088), "GET /cart", None, None, None, None),
]


def test_sessions_logout_expiry_and_relogin(spark):
    root = write_tables(spark, {"session_events": EVENTS, "products": CATALOGUE,
                                "route_guards": GUARDS})
    got = {r.seq: (r.session_no, r.decision) for r in sessions.authorize_requests(spark, root).collect()}
    assert got == {1: (1, "login_required"), 2: (1, "allow"), 3: (1, "allow"),
                   4: (1, "access_denied"), 5: (1, "allow"), 6: (1, "allow"), 7: (1, "allow"),
                   8: (2, "allow"), 9: (2, "allow"), 10: (3, "login_required")}
    carts_ = {r.session_no: (r.item_count, r.total, r.is_empty)
              for r in sessions.replay_carts(spark, root).collect()}
    assert carts_ == {1: (2, d("6.50"), False), 2: (0, d("0.00"), True), 3: (0, d("0.00"), True)}
    twelve = {r.seq: r.session_no for r in sessions.sessionize(spark, root, "12 hours").collect()}
    assert twelve[10] == 3 and twelve[8] == 2


def test_images_latest_upload_wins(spark):
    folder = tempfile.mkdtemp(prefix="basketry-images-")
    for sub, name, data, mtime in [("a", "x.png", b"old", 1_700_000_000),
                                   ("b", "x.png", b"new", 1_700_000_100),
                                   ("a", "y.png", b"yyy", 1_700_000_050)]:
        os.makedirs(f"{folder}/{sub}", exist_ok=True)
        with open(f"{folder}/{sub}/{name}", "wb") as fh:
            fh.write(data)
        os.utime(f"{folder}/{sub}/{name}", (mtime, mtime))
    files = read_image_files(spark, folder)
    got = {r.file_name: (bytes(r.content), r.copies) for r in images.ingest_images(files).collect()}
    assert got == {"x.png": (b"new", 2), "y.png": (b"yyy", 1)}


def test_product_changes_are_written_as_new_tables(spark, shop):
    out = tempfile.mkdtemp(prefix="basketry-changes-") + "/run"
    paths = changes.write_product_changes(spark, shop, out)
    assert set(paths) == {"products", "results", "versions"}
    written = sorted(r.product_id for r in spark.read.parquet(paths["products"]).collect())
    assert written == [1, 2, 3, 5, 6, 7]
    results = {r.seq: r.status for r in spark.read.parquet(paths["results"]).collect()}
    assert results[29] == "error" and results[57] == "ok"
    versions = spark.read.parquet(paths["versions"])
    assert versions.filter("product_id = 4 AND deleted").count() == 1
    with pytest.raises(Exception):
        changes.write_product_changes(spark, shop, out)
