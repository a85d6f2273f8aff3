"""The job that erases accounts. See :mod:`basketry.plans.carts` for conventions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import erasure
from basketry.plans.sessions import SESSIONIZED_SQL, sessionized_log
from basketry.session import scratch_path
from basketry.sources import read_table, write_table, write_tables

TABLES = ["users", *erasure.FORMS, "session_events"]


def erase_accounts(spark: SparkSession, root: str, user_ids: Iterable[int] = (1,)) -> DataFrame:
    """Erase accounts from every table that holds them; returns the erased records.

    The tables without those records go to a fresh folder below the checkpoint
    root, each as ``<name>.parquet`` beside the list of ``erased`` records.
    The stored tables stay as they are.
    """
    listed = spark.createDataFrame([(i,) for i in user_ids], "user_id long")
    tables = {name: read_table(spark, root, name) for name in TABLES}
    out = scratch_path(spark, "erasure")
    write_table(erasure.records_of(listed, tables, sessionized_log(spark, root)), f"{out}/erased")
    erased = spark.read.parquet(f"{out}/erased")
    write_tables({name: (erasure.without(table, name, erased), f"{out}/{name}.parquet")
                  for name, table in tables.items()})
    return erased


ERASE_ACCOUNTS_SQL = f"""
WITH u AS (SELECT * FROM users WHERE user_id = 1),
m AS (SELECT lower(email) AS email FROM u WHERE email <> '')
SELECT 'users' AS table_name, user_id AS record_id FROM u
UNION SELECT 'registrations', seq FROM registrations WHERE lower(email) IN (SELECT email FROM m)
UNION SELECT 'login_attempts', seq FROM login_attempts WHERE lower(email) IN (SELECT email FROM m)
UNION SELECT 'session_events', seq FROM ({SESSIONIZED_SQL}) s
WHERE route <> 'GET /logout'
  AND CASE WHEN route = 'POST /login' AND user_id IS NOT NULL THEN user_id ELSE session_user_id END = 1
"""
