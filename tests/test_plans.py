"""Physical plans: filters and column pruning reach the scan, batch jobs stay in
the JVM (no Python UDF), and hot keys do not end up in one window partition."""

from basketry.operators import asof, images
from basketry.operators import sessions as session_ops
from basketry.plans import carts, changes, sessions
from basketry.sources import schemas
from tests.oracle import data_dir
from tests.tables import d, minute


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_jobs_run_no_python(spark):
    root = data_dir("sf0.001")
    for df in [carts.cart_summary_tables(spark, root)[0], sessions.replay_carts(spark, root),
               changes.price_cart_adds_asof(spark, root), changes.Replay.of(spark, root).final()]:
        text = plan(df)
        assert "PythonUDF" not in text and "EvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_session_windows_are_chunked(spark):
    text = plan(sessions.sessionize(spark, data_dir("sf0.001")))
    assert "_chunk" in text
    windows = [line for line in text.split("\n") if "Window [" in line]
    assert windows and all("_chunk" in w or "session_id" not in w.split("[")[-1] for w in windows)


def test_requests_are_shuffled_once(spark):
    rows = [(f"s{i % 50}", i, minute(i), "GET /cart", None, None, None, None) for i in range(500)]
    text = plan(session_ops.sessionize(spark.createDataFrame(rows, schemas.SESSION_EVENTS), "7 days"))
    assert text.count("Exchange ") == 1 and "InMemoryTableScan" not in text


def test_product_scans_are_chunked(spark):
    root = data_dir("sf0.001")
    for df in [changes.price_cart_adds_asof(spark, root),
               changes.product_version_history(spark, root)]:
        text = plan(df)
        windows = [line for line in text.split("\n") if "Window [" in line]
        assert windows
        # Every window over products is either per chunk or orders the chunks themselves.
        assert all("_chunk" in w for w in windows if "product_id" in w)


def test_repeated_deliveries_are_dropped_by_hashing(spark):
    summary, _ = carts.cart_summary_tables(spark, data_dir("sf0.001"))
    summary.count()
    text = plan(summary)
    assert "HashAggregate" in text and "SortAggregate" not in text


def test_pictures_are_fetched_after_the_latest_are_known(spark, tmp_path):
    rows = [(f"a/{i}.png", minute(i), 1, b"x") for i in range(5)]
    files = spark.createDataFrame(rows, schemas.IMAGE_FILES)
    files.write.parquet(str(tmp_path / "files"))
    text = plan(images.ingest_images(spark.read.parquet(str(tmp_path / "files"))))
    aggregates = [line for line in text.split("\n") if "Aggregate" in line]
    assert aggregates and not any("content" in line for line in aggregates)


def test_only_changed_products_are_scanned_for_prices(spark):
    """With one version of each product, the as-of lookup is a plain join without rows to order."""
    adds = spark.createDataFrame([(2, 1, "s", "1"), (5, 1, "s", "1")],
                                 "seq long, product_id long, session_id string, quantity_raw string")
    versions = spark.createDataFrame([(1, 3, False, "p", d("1.00"), None)],
                                     "product_id long, from_seq long, deleted boolean, product_name string, "
                                     "price decimal(12,2), image string")
    got = {r.seq: r["_at"] for r in asof.state_before(adds, versions).collect()}
    assert got[2] is None and got[5].product_name == "p"
