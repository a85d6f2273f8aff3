"""Erase what the shop stores about given accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.sessions import LOGOUT, is_successful_login

FORMS = ["registrations", "login_attempts"]


def records_of(user_ids: DataFrame, tables: dict[str, DataFrame], sessionized: DataFrame) -> DataFrame:
    """The records that belong to the accounts in ``user_ids``: table_name and record_id.

    ``tables`` holds users and the submitted forms, ``sessionized`` the request
    log with each request's account. Forms belong to an account by their
    email, ignoring case. A request belongs to the account it logs in, or else
    to the one logged in. Logouts stay, so that sessions still end there.
    """
    users = tables["users"].join(user_ids.distinct(), "user_id", "left_semi")
    emails = users.where("email != ''").select(F.lower("email").alias("_email")).distinct()
    owner = F.when(is_successful_login(), F.col("user_id")).otherwise(F.col("session_user_id"))
    requests = (sessionized.where(F.col("route") != LOGOUT).select("seq", owner.alias("user_id"))
                .join(user_ids.distinct(), "user_id", "left_semi"))
    found = {"users": users.select(F.col("user_id").alias("record_id")),
             "session_events": requests.select(F.col("seq").alias("record_id"))}
    for name in FORMS:
        forms = tables[name].select("seq", F.lower("email").alias("_email"))
        found[name] = forms.join(emails, "_email", "left_semi").select(F.col("seq").alias("record_id"))
    parts = [rows.select(F.lit(name).alias("table_name"), "record_id") for name, rows in found.items()]
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    return every.distinct()


def without(table: DataFrame, name: str, erased: DataFrame) -> DataFrame:
    """The rows of a table that are not among its erased records, repeated deliveries included."""
    key = "user_id" if name == "users" else "seq"
    gone = erased.where(F.col("table_name") == name).select(F.col("record_id").alias("_gone"))
    return table.join(gone, F.col(key) == F.col("_gone"), "left_anti")
