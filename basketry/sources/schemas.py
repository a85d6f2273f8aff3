"""Declared schemas of the shop's tables.

Every reader applies these instead of inferring types, so a job never depends
on what a particular file happens to contain.
"""

from pyspark.sql import types as T

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price", T.DecimalType(12, 2)),
    T.StructField("category", T.StringType()),
    T.StructField("image", T.StringType()),
])

USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("password_hash", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("contact", T.StringType()),
    T.StructField("role", T.StringType()),
])

REGISTRATIONS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("password", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("contact", T.StringType()),
    T.StructField("role", T.StringType()),
])

LOGIN_ATTEMPTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("password", T.StringType()),
])

CART_ADDS = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity_raw", T.StringType()),
])

SESSION_EVENTS = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("route", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("role", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity_raw", T.StringType()),
])

PRODUCT_CHANGES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price", T.DecimalType(12, 2)),
    T.StructField("category", T.StringType()),
    T.StructField("image", T.StringType()),
    T.StructField("current_image", T.StringType()),
    T.StructField("set_fields", T.ArrayType(T.StringType())),
])

IMAGE_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

ROUTE_GUARDS = T.StructType([
    T.StructField("route", T.StringType()),
    T.StructField("guard", T.StringType()),
])

TABLES = {
    "products": PRODUCTS,
    "users": USERS,
    "registrations": REGISTRATIONS,
    "login_attempts": LOGIN_ATTEMPTS,
    "cart_adds": CART_ADDS,
    "session_events": SESSION_EVENTS,
    "product_changes": PRODUCT_CHANGES,
    "image_files": IMAGE_FILES,
    "route_guards": ROUTE_GUARDS,
}

# The other column naming the catalogue is stored under in older exports.
PRODUCT_ALIASES = {"product_id": ["productId"], "product_name": ["productName"]}
