"""Streaming jobs run over a folder of shop tables: each reads its table as a
stream (everything available now), runs to the end, and returns the final
table. State, progress and outputs go to a fresh folder below the session's
checkpoint root. Their final results equal the batch jobs', so the batch SQL
states them too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.plans import accounts as accounts_plans
from basketry.plans import carts as cart_plans
from basketry.plans import changes as change_plans
from basketry.plans import images as image_plans
from basketry.plans import sessions as session_plans
from basketry.session import scratch_path
from basketry.sources import read_table
from basketry.streaming import jobs
from basketry.streaming.jobs import StreamSource


def _source(root: str, table: str) -> StreamSource:
    """The table as a stream, whether it is one file or a folder of part files.

    The braces make the path a pattern. Spark takes a plain path for a folder.
    """
    return StreamSource(f"{root.rstrip('/')}/{{{table}}}.parquet")


def stream_price_cart_adds(spark: SparkSession, root: str) -> DataFrame:
    """Price add-to-cart requests as they arrive."""
    return jobs.stream_price_cart_adds(spark, _source(root, "cart_adds"),
                                       read_table(spark, root, "products"),
                                       scratch_path(spark, "stream-priced-adds"))


STREAM_PRICE_CART_ADDS_SQL = cart_plans.PRICE_CART_ADDS_SQL


def stream_cart_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-cart totals kept current as adds arrive."""
    return jobs.stream_cart_summary(spark, _source(root, "cart_adds"),
                                    read_table(spark, root, "products"),
                                    scratch_path(spark, "stream-cart-summary"))


STREAM_CART_SUMMARY_SQL = cart_plans.CART_SUMMARY_SQL


def stream_rejected_cart_adds(spark: SparkSession, root: str) -> DataFrame:
    """Refused add-to-cart requests, written with their reason as they arrive."""
    out = scratch_path(spark, "stream-rejected-adds")
    jobs.stream_cart_summary(spark, _source(root, "cart_adds"),
                             read_table(spark, root, "products"), out)
    return jobs.read_rejected_adds(spark, out)


STREAM_REJECTED_CART_ADDS_SQL = cart_plans.REJECTED_CART_ADDS_SQL


def stream_login_matches(spark: SparkSession, root: str) -> DataFrame:
    """Login attempts checked as they arrive."""
    return jobs.stream_login_matches(spark, _source(root, "login_attempts"),
                                     read_table(spark, root, "users"),
                                     scratch_path(spark, "stream-logins"))


STREAM_LOGIN_MATCHES_SQL = accounts_plans.MATCH_LOGINS_SQL


def stream_register_users(spark: SparkSession, root: str) -> DataFrame:
    """Accepted sign-up forms appended to the user table as they arrive."""
    return jobs.stream_register_users(spark, _source(root, "registrations"),
                                      read_table(spark, root, "users"),
                                      scratch_path(spark, "stream-register"))


STREAM_REGISTER_USERS_SQL = accounts_plans.REGISTER_USERS_SQL


def stream_product_changes(spark: SparkSession, root: str) -> DataFrame:
    """The product table kept current from a stream of product commands."""
    return jobs.stream_product_changes(spark, _source(root, "product_changes"),
                                       read_table(spark, root, "products"),
                                       scratch_path(spark, "stream-products"))


STREAM_PRODUCT_CHANGES_SQL = change_plans.APPLY_PRODUCT_CHANGES_SQL


def stream_ingest_images(spark: SparkSession, root: str) -> DataFrame:
    """The image catalogue kept current as files appear."""
    return jobs.stream_ingest_images(spark, _source(root, "image_files"),
                                     scratch_path(spark, "stream-images"))


STREAM_INGEST_IMAGES_SQL = image_plans.INGEST_IMAGES_SQL


def _session_stream(spark: SparkSession, root: str, mode: str, name: str) -> DataFrame:
    return jobs.stream_session_events(spark, _source(root, "session_events"), mode,
                                      scratch_path(spark, name),
                                      guards=read_table(spark, root, "route_guards"),
                                      products=read_table(spark, root, "products"))


def stream_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions numbered as the request log streams in."""
    return _session_stream(spark, root, "sessions", "stream-sessions")


STREAM_SESSIONS_SQL = session_plans.SESSIONIZE_SQL


def stream_authorize_requests(spark: SparkSession, root: str) -> DataFrame:
    """Access decisions as the request log streams in."""
    return _session_stream(spark, root, "access", "stream-access")


STREAM_AUTHORIZE_REQUESTS_SQL = session_plans.AUTHORIZE_REQUESTS_SQL


def stream_carts(spark: SparkSession, root: str) -> DataFrame:
    """Live carts per browser session, emitted when each session ends."""
    return _session_stream(spark, root, "carts", "stream-carts")


STREAM_CARTS_SQL = session_plans.REPLAY_CARTS_SQL
