"""Accounts: sign-up validation, registration, login matching and email checks.

Passwords are only ever turned into the stored SHA-1 hash; no output column
holds a plain password. SHA-1 is kept to match the existing user table, not
because it suits new credentials. Emails compare ignoring case (blanks and
accents count); roles compare exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry import functions as fx
from basketry.operators import ordered
from basketry.operators.deliveries import one_per_delivery

FORM_FIELDS = ["username", "email", "password", "address", "contact", "role"]
USER_COLUMNS = ["user_id", "username", "email", "password_hash", "address", "contact", "role"]
MIN_PASSWORD_UNITS = 6


def registration_status(forms: DataFrame) -> DataFrame:
    """Add ``status``: the first rule a form breaks, or 'ok'.

    'missing_field' when any field is NULL or '' (checked first), then
    'short_password' under 6 UTF-16 code units.
    """
    missing = F.lit(False)
    for name in FORM_FIELDS:
        missing = missing | fx.is_blank(name)
    status = (F.when(missing, F.lit("missing_field"))
              .when(fx.utf16_length("password") < MIN_PASSWORD_UNITS, F.lit("short_password"))
              .otherwise(F.lit("ok")))
    return forms.withColumn("status", status)


def validate_registrations(registrations: DataFrame) -> DataFrame:
    """seq and status per submitted form (one row per seq)."""
    return registration_status(one_per_delivery(registrations)).select("seq", "status")


def check_email_shapes(registrations: DataFrame) -> DataFrame:
    """seq, email and whether a browser's email field would accept it."""
    forms = one_per_delivery(registrations)
    return forms.select("seq", "email", fx.is_email("email").alias("valid_shape"))


def next_ids(rows: DataFrame, existing: DataFrame, id_col: str, order: str,
             name: str, last_id: int | None = None) -> DataFrame:
    """Give ``rows`` consecutive ids after the largest ``existing[id_col]``, in ``order``.

    ``last_id``, when given, is the last id already handed out (ids are never
    reused, so after a delete it may exceed the largest existing id). The
    offset is a scalar subquery (no cross join); numbering within the rows
    uses the balanced ordered scan, not a single-partition window.
    """
    if last_id is not None:
        largest = F.lit(last_id).cast("bigint")
    else:
        largest = existing.select(F.coalesce(F.max(id_col), F.lit(0).cast("bigint"))).scalar()
    numbered = ordered.row_numbers(rows, [], [order], "_k")
    return numbered.withColumn(name, (largest + F.col("_k")).cast("bigint")).drop("_k")


def accepted_users(users: DataFrame, registrations: DataFrame,
                   last_id: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(new_users, status): accepted forms as new user rows, and every form's status.

    Accepted forms get ids after the largest existing id (or ``last_id``) in
    seq order and the password's hash; duplicate emails are allowed.
    """
    forms = registration_status(one_per_delivery(registrations))
    accepted = forms.filter(F.col("status") == F.lit("ok"))
    accepted = accepted.select("seq", *[c for c in FORM_FIELDS if c != "password"],
                               fx.password_hash("password").alias("password_hash"))
    new = next_ids(accepted, users, "user_id", "seq", "user_id", last_id).select(*USER_COLUMNS)
    return new, forms.select("seq", "status")


def register_users(users: DataFrame, registrations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(users, status): the user table with accepted forms appended, and every form's status."""
    new, status = accepted_users(users, registrations)
    return users.select(*USER_COLUMNS).unionByName(new), status


def _first_account() -> Column:
    """The account a login resolves to: smallest user_id; should an id repeat,
    a known role before NULL, then the smallest role (a deterministic pick)."""
    return F.min_by(F.struct("user_id", "role"),
                    F.struct("user_id", F.col("role").isNull(), "role"))


def self_registered_admins(registrations: DataFrame) -> DataFrame:
    """Accepted sign-up forms whose chosen role is exactly 'admin'.

    The sign-up form lets anyone pick the administrator role and the server
    accepts it; these are the grants to review.
    """
    forms = registration_status(one_per_delivery(registrations))
    return forms.filter((F.col("status") == F.lit("ok")) & (F.col("role") == F.lit("admin"))) \
                .select("seq", "username", "email", "role")


def first_user_per_email(users: DataFrame) -> DataFrame:
    """Per lower-cased email: the smallest user_id, its role, and how many accounts share it."""
    keyed = users.filter(F.col("email").isNotNull())
    return (keyed.groupBy(fx.text_key("email").alias("email_key"))
                 .agg(_first_account().alias("u"),
                      F.count(F.lit(1)).alias("accounts"))
                 .select("email_key", F.col("u.user_id").alias("user_id"),
                         F.col("u.role").alias("role"), "accounts"))


def duplicate_email_accounts(users: DataFrame) -> DataFrame:
    """Emails (case ignored) registered to two or more accounts, with their ids ascending."""
    keyed = users.filter(F.col("email").isNotNull())
    grouped = (keyed.groupBy(fx.text_key("email").alias("email_key"))
                    .agg(F.count(F.lit(1)).alias("accounts"),
                         F.array_sort(F.collect_list("user_id")).alias("user_ids")))
    return grouped.filter(F.col("accounts") >= 2)


def match_logins(attempts: DataFrame, users: DataFrame,
                 case_sensitive: bool = False) -> DataFrame:
    """Check each login attempt: 'missing_field', 'invalid' or 'ok' with the account.

    Credentials match on (email, SHA-1 of the password); the email ignores
    case unless ``case_sensitive``. When several accounts match, the smallest
    user_id wins.
    """
    key = (lambda c: F.col(c)) if case_sensitive else fx.text_key
    accounts = (users.filter(F.col("email").isNotNull())
                     .groupBy(key("email").alias("_email"),
                              F.col("password_hash").alias("_hash"))
                     .agg(_first_account().alias("_u")))
    tries = one_per_delivery(attempts).select(
        "seq", (fx.is_blank("email") | fx.is_blank("password")).alias("_missing"),
        key("email").alias("_email"), fx.password_hash("password").alias("_hash"))
    joined = tries.join(accounts, ["_email", "_hash"], "left")
    ok = (~F.col("_missing")) & F.col("_u").isNotNull()
    status = (F.when(F.col("_missing"), F.lit("missing_field"))
              .when(ok, F.lit("ok")).otherwise(F.lit("invalid")))
    return joined.select(
        "seq", status.alias("status"),
        F.when(ok, F.col("_u.user_id")).alias("user_id"),
        F.when(ok, F.col("_u.role")).alias("role"),
        F.when(ok, fx.landing_page(F.col("_u.role"))).alias("landing"))


def failed_logins_per_email(attempts: DataFrame, users: DataFrame) -> DataFrame:
    """Invalid login attempts per lower-cased email, and whether an account has it."""
    failed_checks = match_logins(attempts, users).filter(F.col("status") == F.lit("invalid"))
    emails = one_per_delivery(attempts).select("seq", "email")
    failed = failed_checks.select("seq").join(emails, "seq")
    per_email = failed.groupBy(fx.text_key("email").alias("email_key")).agg(
        F.count(F.lit(1)).alias("failures"), F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"))
    known = (users.filter(F.col("email").isNotNull())
                  .select(fx.text_key("email").alias("email_key")).distinct()
                  .withColumn("known", F.lit(True)))
    out = per_email.join(known, "email_key", "left")
    return out.select("email_key", "failures", "first_seq", "last_seq",
                      F.coalesce(F.col("known"), F.lit(False)).alias("known"))
