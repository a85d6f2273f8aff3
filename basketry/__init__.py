"""basketry: online-grocery analytics as Spark DataFrame and Structured Streaming jobs.

The package turns the shop's raw tables (catalogue, accounts, sign-up and login
forms, the request log, cart adds, the product command log and uploaded images)
into the results the shop's pages and rules produce: priced carts, stock
listings, replayed catalogues, login outcomes, access decisions and sessions.

Layout:
    functions/  column expressions (parsing, labels, hashing, validation)
    sources/    declared schemas, table readers and writers, image files, JDBC
    operators/  DataFrame -> DataFrame building blocks (carts, catalogue, ...)
    plans/      named jobs: read the tables under a folder, return a result
    streaming/  Structured Streaming versions of the live jobs
"""

__all__ = ["session"]
