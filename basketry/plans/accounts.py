"""Account jobs over a folder of shop tables: sign-ups, logins and email checks.
See :mod:`basketry.plans.carts` for conventions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.functions import EMAIL_PATTERN
from basketry.operators import accounts
from basketry.session import scratch_path
from basketry.sources import read_table, write_tables

MISSING_SQL = " OR ".join(f"{c} IS NULL OR {c} = ''" for c in accounts.FORM_FIELDS)
# UTF-16 length: characters beyond the basic plane (4 UTF-8 bytes) count twice.
UTF16_LEN_SQL = ("(length(password) + length(regexp_replace(password, "
                 "'[^\\x{10000}-\\x{10FFFF}]', '', 'g')))")
STATUS_SQL = (f"CASE WHEN {MISSING_SQL} THEN 'missing_field' "
              f"WHEN {UTF16_LEN_SQL} < 6 THEN 'short_password' ELSE 'ok' END")
FORMS_SQL = "(SELECT DISTINCT * FROM registrations)"


def validate_registrations(spark: SparkSession, root: str) -> DataFrame:
    """The first rule each sign-up form breaks, or 'ok'."""
    return accounts.validate_registrations(read_table(spark, root, "registrations"))


VALIDATE_REGISTRATIONS_SQL = f"SELECT seq, {STATUS_SQL} AS status FROM {FORMS_SQL} f"


def check_email_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Whether each sign-up email has a shape a browser's email field accepts."""
    return accounts.check_email_shapes(read_table(spark, root, "registrations"))


EMAIL_SQL_PATTERN = EMAIL_PATTERN.replace("'", "''").replace("\\z", "$")
CHECK_EMAIL_SHAPES_SQL = (f"SELECT seq, email, coalesce(regexp_full_match(email, "
                          f"'{EMAIL_SQL_PATTERN}'), false) AS valid_shape FROM {FORMS_SQL} f")


def register_users_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(users after sign-up, status per form)."""
    return accounts.register_users(read_table(spark, root, "users"),
                                   read_table(spark, root, "registrations"))


def register_users(spark: SparkSession, root: str) -> DataFrame:
    """Append accepted sign-up forms to the user table with new ids and hashed passwords.

    Writes the per-form status and the new user table version below the
    checkpoint root, and returns the written user table.
    """
    users, status = register_users_tables(spark, root)
    out = scratch_path(spark, "register-users")
    paths = write_tables({"status": (status, f"{out}/registration_status"),
                          "users": (users, f"{out}/users")})
    return spark.read.parquet(paths["users"])


REGISTER_USERS_SQL = f"""
SELECT user_id, username, email, password_hash, address, contact, role FROM users
UNION ALL
SELECT (SELECT coalesce(max(user_id), 0) FROM users) + row_number() OVER (ORDER BY seq),
       username, email, sha1(password), address, contact, role
FROM {FORMS_SQL} f WHERE {STATUS_SQL} = 'ok'
"""


def match_logins(spark: SparkSession, root: str) -> DataFrame:
    """Outcome, matched account and landing page of every login attempt."""
    return accounts.match_logins(read_table(spark, root, "login_attempts"),
                                 read_table(spark, root, "users"))


MATCH_LOGINS_SQL = """
WITH a AS (SELECT DISTINCT * FROM login_attempts),
u AS (SELECT lower(email) AS e, password_hash AS h, min(user_id) AS user_id,
             min(struct_pack(u := user_id, n := role IS NULL, r := role)).r AS role
      FROM users WHERE email IS NOT NULL GROUP BY 1, 2),
j AS (SELECT a.seq, (a.email IS NULL OR a.email = '' OR a.password IS NULL OR a.password = '')
             AS missing, u.user_id, u.role
      FROM a LEFT JOIN u ON lower(a.email) = u.e AND sha1(a.password) = u.h)
SELECT seq,
       CASE WHEN missing THEN 'missing_field' WHEN user_id IS NOT NULL THEN 'ok'
            ELSE 'invalid' END AS status,
       CASE WHEN NOT missing THEN user_id END AS user_id,
       CASE WHEN NOT missing THEN role END AS role,
       CASE WHEN NOT missing AND user_id IS NOT NULL THEN
            CASE WHEN role = 'user' THEN '/shopping' ELSE '/inventory' END END AS landing
FROM j
"""


def first_user_per_email(spark: SparkSession, root: str) -> DataFrame:
    """The account a login by email resolves to when several share the address."""
    return accounts.first_user_per_email(read_table(spark, root, "users"))


FIRST_USER_PER_EMAIL_SQL = """
SELECT lower(email) AS email_key, min(user_id) AS user_id,
       min(struct_pack(u := user_id, n := role IS NULL, r := role)).r AS role,
       count(*) AS accounts
FROM users WHERE email IS NOT NULL GROUP BY lower(email)
"""


def duplicate_email_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Email addresses registered to more than one account."""
    return accounts.duplicate_email_accounts(read_table(spark, root, "users"))


DUPLICATE_EMAIL_ACCOUNTS_SQL = """
SELECT lower(email) AS email_key, count(*) AS accounts, list_sort(list(user_id)) AS user_ids
FROM users WHERE email IS NOT NULL GROUP BY lower(email) HAVING count(*) >= 2
"""


def failed_logins_per_email(spark: SparkSession, root: str) -> DataFrame:
    """Failed login attempts per email address."""
    return accounts.failed_logins_per_email(read_table(spark, root, "login_attempts"),
                                            read_table(spark, root, "users"))


FAILED_LOGINS_PER_EMAIL_SQL = f"""
WITH m AS ({MATCH_LOGINS_SQL}),
a AS (SELECT DISTINCT seq, email FROM login_attempts)
SELECT lower(a.email) AS email_key, count(*) AS failures, min(a.seq) AS first_seq,
       max(a.seq) AS last_seq,
       lower(a.email) IN (SELECT lower(email) FROM users WHERE email IS NOT NULL) AS known
FROM m JOIN a ON m.seq = a.seq WHERE m.status = 'invalid' GROUP BY lower(a.email)
"""


def self_registered_admins(spark: SparkSession, root: str) -> DataFrame:
    """Accepted sign-ups that chose the administrator role for themselves."""
    return accounts.self_registered_admins(read_table(spark, root, "registrations"))


SELF_REGISTERED_ADMINS_SQL = (f"SELECT seq, username, email, role FROM {FORMS_SQL} f "
                              f"WHERE {STATUS_SQL} = 'ok' AND role = 'admin'")
