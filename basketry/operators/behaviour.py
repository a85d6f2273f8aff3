"""How shoppers move through the shop: the path to a filled cart, carts passed on
between accounts, how accounts compare and come back, and what prices do.

All of it works on the sessionized request log (see
:mod:`basketry.operators.sessions`). Order-dependent steps run on chunks of a
session, so one that holds much of the log is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry import functions as fx
from basketry.operators import asof, ordered
from basketry.operators.sessions import ADD_TO_CART, ORDER, allowed_adds, is_successful_login

SESSION = ["session_id", "session_no"]
PRODUCT_PAGE = "GET /product/:id"
STEPS = ["visit", "login", "shopping", "add", "cart"]


def furthest_step(requests: DataFrame, keys: Sequence[str], order: Sequence[str],
                  steps: int) -> DataFrame:
    """The last of ``steps`` steps that each of ``keys`` reaches, taking them one after another.

    ``requests`` has one row per request that can complete a step, with that
    ``step`` (2 or higher); every key starts at step 1. Each chunk of a key
    states where it leads from every step one could enter it at. These lists
    are short and are followed from chunk to chunk.
    """
    chunked = ordered.chunk(requests.select(*keys, *order, "step"), keys, order)
    taken = (chunked.groupBy(ordered.CHUNK, *keys)
             .agg(F.array_sort(F.collect_list(F.struct(*order, "step"))).alias("taken")))
    leads = F.expr(f"aggregate(taken, sequence(1, {steps}), (at, r) -> "
                   "transform(at, s -> if(r.step = s + 1, s + 1, s)))")
    return (taken.select(ordered.CHUNK, *keys, leads.alias("leads"))
            .groupBy(*keys)
            .agg(F.array_sort(F.collect_list(F.struct(ordered.CHUNK, "leads"))).alias("chunks"))
            .select(*keys, F.expr("aggregate(chunks, 1, (s, c) -> c.leads[s - 1])").alias("step")))


def shopping_funnel(sessionized: DataFrame, products: DataFrame) -> DataFrame:
    """Per day and step, the sessions that got there and their share of the day's sessions.

    The steps are a visit, a successful login, the shopping page, an add that
    ends up in the cart, and the cart page. Each must follow the one before.
    A session counts on the UTC day of its first request.
    """
    known = products.select("product_id", F.lit(True).alias("_known"))
    added = allowed_adds(sessionized).join(known, "product_id").withColumn("step", F.lit(4))
    seen = sessionized.withColumn(
        "step", F.when(is_successful_login(), 2).when(F.col("route") == "GET /shopping", 3)
        .when(F.col("route") == "GET /cart", 5)).where("step is not null")
    columns = [*SESSION, *ORDER, "step"]
    reached = furthest_step(seen.select(*columns).unionByName(added.select(*columns)),
                            SESSION, ORDER, len(STEPS))
    none = F.lit(None)
    both = (sessionized.select(*SESSION, "ts", none.cast("int").alias("step"))
            .unionByName(reached.select(*SESSION, none.cast("timestamp").alias("ts"), "step")))
    per_session = both.groupBy(*SESSION).agg(fx.utc_date(F.min("ts")).alias("day"),
                                             F.coalesce(F.max("step"), F.lit(1)).alias("reached"))
    counts = per_session.groupBy("day").agg(
        F.array(*[F.count_if(F.col("reached") >= i + 1) for i in range(len(STEPS))]).alias("counts"))
    names = F.array(*map(F.lit, STEPS))
    return (counts.select("day", F.posexplode("counts").alias("at", "sessions"),
                          F.col("counts")[0].alias("visits"))
            .select("day", (F.col("at") + 1).alias("step"), names[F.col("at")].alias("name"),
                    "sessions", (F.col("sessions") / F.col("visits")).alias("share")))


def inherited_carts(sessionized: DataFrame, priced: DataFrame) -> DataFrame:
    """Logins that showed a new account the cart of another one.

    A login in a running session keeps the cart. One row per successful login
    that changes the account while the cart holds ``lines`` added by others,
    with their ``value``. Others' lines are all of the session's lines so far
    without the new account's own: two running sums, over the session and
    over each account in it.
    """
    money = "decimal(38,2)"
    lines = priced.select(*SESSION, *ORDER, F.col("session_user_id").alias("owner"),
                          F.lit(None).cast("bigint").alias("_from"), F.lit(1).alias("_line"),
                          fx.line_total("price", "quantity").alias("_value"))
    logins = (sessionized.where(is_successful_login() & (F.col("user_id") != F.col("session_user_id")))
              .select(*SESSION, *ORDER, F.col("user_id").alias("owner"),
                      F.col("session_user_id").alias("_from"), F.lit(0).alias("_line"),
                      F.lit(0).cast(money).alias("_value")))
    rows = lines.unionByName(logins)
    for keys, name in ((SESSION, "all"), ([*SESSION, "owner"], "own")):
        chunked = ordered.chunk(rows, keys, ORDER)
        rows = ordered.unchunk(ordered.scan(chunked, keys, ORDER, sums={
            f"_{name}_lines": "_line", f"_{name}_value": "_value"}))
    return (rows.withColumn("lines", F.col("_all_lines") - F.col("_own_lines"))
            .where("_from is not null and lines > 0")
            .select("seq", *SESSION, F.col("_from").alias("from_user_id"),
                    F.col("owner").alias("to_user_id"), "lines",
                    (F.col("_all_value") - F.col("_own_value")).cast(money).alias("value")))


def rate_by_rank(rows: DataFrame, key: str, figure: str, name: str, classes: int = 5) -> DataFrame:
    """Add ``name``: 1 for the lowest values of ``figure`` up to ``classes`` for the highest.

    A row's class follows from the share of rows with a strictly lower value,
    so equal values share a class. Rows are numbered over chunks of the
    sorted table, and all rows of one value take the number of its first row,
    so neither the table nor a very common value has to fit one task.
    """
    order = [figure, key]
    chunked = ordered.chunk(rows, [], order)
    numbered = ordered.scan(chunked, [], order, lags={"_before": figure}, sums={"_number": F.lit(1)})
    first = F.col("_before").isNull() | (F.col("_before") != F.col(figure))
    ranked = ordered.scan(numbered, [], order,
                          fills_upto={"_lower": F.when(first, F.col("_number") - 1)})
    total = rows.select(F.count(F.lit(1))).scalar()
    return (ordered.unchunk(ranked).withColumn("_total", total)
            .withColumn(name, F.expr(f"cast(1 + {classes} * _lower div _total as int)"))
            .drop("_before", "_number", "_lower", "_total"))


def score_customers(priced: DataFrame) -> DataFrame:
    """Per account: its latest add, carts and their value, each also rated from 1 to 5.

    ``priced`` holds the accepted adds of the request log with the account
    logged in at each. A cart counts for every account that added to it.
    """
    # Carts first: an account's adds shrink to one row per cart before they meet.
    carts = priced.groupBy("session_user_id", *SESSION).agg(
        F.max("ts").alias("ts"), F.sum(fx.line_total("price", "quantity")).alias("value"))
    scored = carts.groupBy(F.col("session_user_id").alias("user_id")).agg(
        F.max("ts").alias("last_add"), F.count(F.lit(1)).alias("carts"),
        F.sum("value").cast("decimal(38,2)").alias("value"))
    # Rating sorts and counts the accounts again and again, but not the adds.
    scored = ordered.keep(scored)
    ratings = {"recency_score": "last_add", "frequency_score": "carts", "value_score": "value"}
    for name, figure in ratings.items():
        scored = rate_by_rank(scored, "user_id", figure, name)
    return scored


def account_retention(sessionized: DataFrame) -> DataFrame:
    """Per week in which accounts were first active, how many are active in each later week.

    An account is active in a week when it makes a request or logs in. Weeks
    start on Monday (UTC) and run to the log's last one, idle weeks included.
    """
    def monday(day: Column) -> Column:
        return F.date_sub(day, F.weekday(day))

    # A login that changes the account is a request of the one before, too.
    accounts = F.array_compact(F.array("session_user_id", F.when(is_successful_login(), F.col("user_id"))))
    seen = (sessionized.select(F.explode(accounts).alias("user_id"), monday(fx.utc_date("ts")).alias("week"))
            .groupBy("user_id").agg(F.collect_set("week").alias("weeks"))
            .select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
            .groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active")))
    last = sessionized.select(monday(fx.utc_date(F.max("ts")))).scalar()
    cohorts = (seen.where("week = cohort_week").select("cohort_week", F.col("active").alias("accounts"))
               .withColumn("last", last)
               .withColumn("week_no", F.explode(F.expr("sequence(0, cast(datediff(last, cohort_week) div 7 as int))"))))
    active = seen.withColumn("week_no", F.expr("cast(datediff(week, cohort_week) div 7 as int)")).drop("week")
    return (cohorts.join(active, ["cohort_week", "week_no"], "left")
            .withColumn("active", F.coalesce("active", F.lit(0)))
            .select("cohort_week", "week_no", "accounts", "active",
                    (F.col("active") / F.col("accounts")).alias("share")))


def price_response(sessionized: DataFrame, versions: DataFrame) -> DataFrame:
    """Per product and price, the sessions that opened its page and those that also put it in the cart.

    ``versions`` tells what a product cost when each request came in. Requests
    for products that did not exist then, or without an account, don't count.
    """
    asked = (sessionized.where(F.col("route").isin(PRODUCT_PAGE, ADD_TO_CART)
                               & F.col("session_user_id").isNotNull())
             .select("seq", "product_id", *SESSION, "route"))
    met = asof.accepted(asof.state_before(asked, versions))
    per_session = met.groupBy("product_id", "price", *SESSION).agg(
        F.bool_or(F.col("route") == PRODUCT_PAGE).alias("viewed"),
        F.bool_or(F.col("route") == ADD_TO_CART).alias("added")).where("viewed")
    return (per_session.groupBy("product_id", "price")
            .agg(F.count(F.lit(1)).alias("viewers"), F.count_if("added").alias("buyers"))
            .withColumn("rate", F.col("buyers") / F.col("viewers")))
