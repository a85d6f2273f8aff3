"""Streams equal their batch jobs whatever the micro-batch split, including
after a stop and restart from the checkpoint."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from basketry.plans import accounts, carts, changes, images, sessions
from basketry.sources import read_table, schemas
from basketry.streaming import jobs
from basketry.streaming.jobs import StreamSource
from tests.oracle import data_dir, rows_of_spark
from tests.tables import CATALOGUE, GUARDS, minute

PARTS = 4


def land_in_slices(root: str, table: str, parts: int = PARTS) -> tuple[str, list[str]]:
    """Split a table into files in arrival order; return the landing folder and files."""
    data = pq.read_table(f"{root}/{table}.parquet")
    if "seq" in data.column_names:
        data = data.sort_by("seq")
    staging = tempfile.mkdtemp(prefix=f"basketry-{table}-")
    step = -(-data.num_rows // parts)
    files = []
    for i in range(parts):
        path = f"{staging}/part-{i:03d}.parquet"
        pq.write_table(data.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        files.append(path)
    return staging, files


def run_in_two_halves(spark, table, start_job, root):
    """Deliver half the files, run; deliver the rest, restart on the same checkpoint."""
    staging, files = land_in_slices(root, table)
    landing = tempfile.mkdtemp(prefix="basketry-landing-")
    out = tempfile.mkdtemp(prefix="basketry-out-")
    for path in files[: PARTS // 2]:
        os.link(path, f"{landing}/{os.path.basename(path)}")
    start_job(StreamSource(landing, max_files_per_trigger=1), out)
    for path in files[PARTS // 2:]:
        os.link(path, f"{landing}/{os.path.basename(path)}")
    return start_job(StreamSource(landing, max_files_per_trigger=1), out)


def same(a, b):
    assert sorted(a.columns) == sorted(b.columns)
    assert rows_of_spark(a.select(*sorted(a.columns))) == rows_of_spark(b.select(*sorted(b.columns)))


@pytest.fixture(scope="module")
def root():
    return data_dir("odd")


def test_stream_cart_summary_and_priced_adds(spark, root):
    products = read_table(spark, root, "products")
    got = run_in_two_halves(spark, "cart_adds",
                            lambda src, out: jobs.stream_cart_summary(spark, src, products, out), root)
    same(got, carts.cart_summary_tables(spark, root)[0])
    out = tempfile.mkdtemp(prefix="basketry-out-")
    staging, files = land_in_slices(root, "cart_adds")
    jobs.stream_cart_summary(spark, StreamSource(staging, max_files_per_trigger=1), products, out)
    same(jobs.read_rejected_adds(spark, out), carts.rejected_cart_adds(spark, root))
    got = run_in_two_halves(spark, "cart_adds",
                            lambda src, out: jobs.stream_price_cart_adds(spark, src, products, out), root)
    same(got, carts.price_cart_adds(spark, root))


def test_stream_logins_and_registrations(spark, root):
    users = read_table(spark, root, "users")
    got = run_in_two_halves(spark, "login_attempts",
                            lambda src, out: jobs.stream_login_matches(spark, src, users, out), root)
    same(got, accounts.match_logins(spark, root))
    got = run_in_two_halves(spark, "registrations",
                            lambda src, out: jobs.stream_register_users(spark, src, users, out), root)
    same(got, accounts.register_users_tables(spark, root)[0])


def test_stream_product_changes(spark, root):
    products = read_table(spark, root, "products")
    got = run_in_two_halves(spark, "product_changes",
                            lambda src, out: jobs.stream_product_changes(spark, src, products, out),
                            root)
    same(got, changes.Replay.of(spark, root).final())


def test_stream_images(spark, root):
    got = run_in_two_halves(spark, "image_files",
                            lambda src, out: jobs.stream_ingest_images(spark, src, out), root)
    same(got, images.ingest_images(spark, root))


@pytest.mark.parametrize("mode", ["sessions", "access", "carts"])
def test_session_streams(spark, root, mode):
    guards = read_table(spark, root, "route_guards")
    products = read_table(spark, root, "products")
    got = run_in_two_halves(
        spark, "session_events",
        lambda src, out: jobs.stream_session_events(spark, src, mode, out, guards=guards,
                                                    products=products), root)
    expected = {"sessions": sessions.sessionize, "access": sessions.authorize_requests,
                "carts": sessions.replay_carts}[mode](spark, root)
    same(got, expected)


def test_late_requests_join_sessions_shown_before(spark):
    """Requests that arrive six hours late fill the gap between two sessions, one of which goes away."""
    def request(seq, minutes, route, **more):
        row = dict.fromkeys(schemas.SESSION_EVENTS.names) | {"session_id": "s", "seq": seq, "route": route}
        return tuple((row | {"ts": minute(minutes)} | more).values())

    add = {"product_id": 1, "quantity_raw": "2"}
    files = [[request(1, 0, "POST /login", user_id=7, role="user"), request(2, 5, "POST /add-to-cart/:id", **add),
              request(3, 360, "GET /cart")],
             [request(4, 0, "GET /shopping"), request(5, 100, "GET /shopping"), request(6, 200, "GET /shopping"),
              request(7, 300, "POST /add-to-cart/:id", **add)],
             [request(8, 900, "GET /"), request(7, 300, "POST /add-to-cart/:id", **add)],
             [request(9, 2000, "POST /login", user_id=7, role="user"), request(10, 2001, "POST /add-to-cart/:id", **add)]]
    products = spark.createDataFrame(CATALOGUE, schemas.PRODUCTS)
    guards = spark.createDataFrame(GUARDS, schemas.ROUTE_GUARDS)
    landing, out = tempfile.mkdtemp(prefix="basketry-landing-"), tempfile.mkdtemp(prefix="basketry-out-")
    carts_after = []
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, schemas.SESSION_EVENTS).coalesce(1).write.parquet(f"{landing}/{i}")
        got = jobs.stream_session_events(spark, StreamSource(f"{landing}/*"), "carts", out, guards=guards,
                                         products=products, ttl="2 hours")
        carts_after.append(sorted((r.session_no, r.item_count, str(r.total)) for r in got.collect()))
    assert carts_after == [[(1, 1, "3.00"), (2, 0, "0.00")], [(1, 2, "6.00")],
                           [(1, 2, "6.00"), (2, 0, "0.00")],
                           [(1, 2, "6.00"), (2, 0, "0.00"), (3, 1, "3.00")]]
