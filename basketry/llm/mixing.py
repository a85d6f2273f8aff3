"""Mixing documents so that domains reach target shares of the tokens.

Domains overlap: a classifier trained on labelled documents gives each
document a probability for every domain. Documents then get nonnegative
sampling rates such that the expected tokens of each domain, rate x tokens x
probability summed over all documents, match the targets. Everything is
DataFrame and SQL work.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.session import scratch_path

# The classifier learns from so many labelled documents per domain at most.
SAMPLE_PER_DOMAIN = 5000
# A term must occur in so many texts of some domain. Near copies count as one text,
# so that they don't teach their own words.
LEAST_TEXTS = 5
# How much likelier a term's counts must be with its own shares than with one share
# for all domains (as a logarithm), or chance would pick many of the rare words.
LEAST_EVIDENCE = 10.0
# Lacking a term only counts if it is in this share of some domain's texts. Rare
# terms go together, so lacking all of them says less than the sum of each.
COMMON_SHARE = 0.15
# Texts are near copies if their runs of so many words have the same smallest hash.
RUN = 5
# Only terms count that some domain has so many times as often as the commonest
# one (as a logarithm). Long texts have more of every word, and weak terms would add up.
LEAST_SPREAD = 2.0
# Documents of average content join each domain's counts, so that terms without
# evidence weigh the same everywhere: this share of the smallest domain's size.
AVERAGE_SHARE = 0.02
# Posteriors are rounded to this step before rates are fitted.
GRID = 100
STEPS = 60
TOLERANCE = 1e-3


def terms(text: Column) -> Column:
    """A text's distinct words and word shapes, and one empty term.

    A shape has every run of letters replaced by a letter, so it shows
    punctuation and symbols whatever the word.
    """
    lower = F.lower(F.coalesce(text, F.lit("")))
    shapes = F.split(F.regexp_replace(lower, r"\p{L}+", "A"), r"\s+")
    return F.array_distinct(F.concat(F.array(F.lit("")), F.split(lower, r"\s+"), shapes))


def sketch(text: Column) -> Column:
    """The smallest hash of a text's runs of words.

    Two texts agree in it with a chance equal to the share of runs they have in common.
    """
    words = F.split(F.trim(F.lower(F.coalesce(text, F.lit("")))), r"\s+")
    # The outer transform holds the words, or they would be split again for every run.
    return F.transform(F.array(words), lambda held: F.array_min(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(held) - RUN, F.lit(0))),
        lambda start: F.xxhash64(*[F.get(held, start + i) for i in range(RUN)]))))[0]


def word_count(text: Column) -> Column:
    """Tokens as the mix counts them: spaces and line ends, plus one."""
    filled = F.coalesce(text, F.lit(""))
    return (F.length(filled) - F.length(F.translate(filled, " \n", "")) + 1).cast("long")


def _sizes(table: DataFrame) -> dict[str, int]:
    counts = table.groupBy("domain").agg(F.count(F.lit(1)).alias("n"))
    return {r.domain: r.n for r in counts.collect()}


def train(docs: DataFrame, labels: DataFrame, domains: list[str]) -> DataFrame:
    """Naive Bayes over terms: ``term`` and ``weights``, a log-probability for each domain.

    ``labels`` has doc_id and ``domain``; those of documents outside ``docs``
    don't count. The sample holds SAMPLE_PER_DOMAIN documents of each domain,
    the first by a hash of their id, so it doesn't depend on partitioning. The
    empty term holds the priors of all labels and what the lack of the common
    terms says.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "mix")
    labels.join(docs.select("doc_id"), "doc_id", "left_semi").write.parquet(f"{folder}/labels")
    labels = spark.read.parquet(f"{folder}/labels")
    sizes = _sizes(labels)
    total = sum(sizes.get(d, 0) for d in domains)
    # Taking a domain's smallest hashes never needs more than the wanted rows of a task.
    samples = [labels.where(F.col("domain") == d).orderBy(F.xxhash64("doc_id"), "doc_id")
               .limit(SAMPLE_PER_DOMAIN) for d in domains]
    sample = samples[0]
    for more in samples[1:]:
        sample = sample.unionByName(more)
    (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
     .select("domain", sketch(F.col("text")).alias("sketch"),
             F.struct("doc_id", terms(F.col("text")).alias("terms")).alias("first"))
     .groupBy("domain", "sketch").agg(F.min("first").alias("first"))
     .select("domain", "first.terms").write.parquet(f"{folder}/texts"))
    texts = spark.read.parquet(f"{folder}/texts")
    distinct = _sizes(texts)
    taken = [max(distinct.get(d, 0), 1) for d in domains]
    seen = [F.count(F.when(F.col("domain") == d, 1)).alias(f"n{i}")
            for i, d in enumerate(domains)]
    added = AVERAGE_SHARE * min(taken)
    overall = F.col("n") / sum(taken)
    logs = [F.log((F.col(f"n{i}") + overall * added) / (n + added)) for i, n in enumerate(taken)]
    # Languages and topics differ within the commonest domain, so lacking its words proves nothing.
    spread = F.greatest(*logs) - logs[taken.index(max(taken))]
    evidence = sum((F.col(f"n{i}") * (x - F.log(overall)) for i, x in enumerate(logs)), F.lit(0.0))
    common = F.greatest(*[F.col(f"n{i}") / n for i, n in enumerate(taken)]) >= COMMON_SHARE
    absent = [F.when(common, F.log1p(-F.exp(x))).otherwise(0.0) for x in logs]
    known = (texts.select("domain", F.explode("terms").alias("term")).where("term != ''")
             .groupBy("term").agg(F.count(F.lit(1)).alias("n"), *seen)
             .where(F.greatest(*[F.col(f"n{i}") for i in range(len(domains))]) >= LEAST_TEXTS)
             .where((spread >= LEAST_SPREAD) & (evidence >= LEAST_EVIDENCE))
             .withColumn("weights", F.array(*[x - y for x, y in zip(logs, absent)]))
             .withColumn("absent", F.array(*absent)))
    # A text starts as if it had no common term; each one it has makes up for that.
    priors = F.array(*[F.log(F.lit((sizes.get(d, 0) + 0.5) / (total + 1)))
                       + F.coalesce(F.sum(F.col("absent")[i]), F.lit(0.0))
                       for i, d in enumerate(domains)])
    return known.select("term", "weights").unionByName(
        known.agg(priors.alias("weights")).select(F.lit("").alias("term"), "weights"))


def posteriors(docs: DataFrame, model: DataFrame, domains: list[str]) -> DataFrame:
    """One row per document: doc_id, text_hash, tokens and ``posterior``, a probability per domain.

    Rows that agree in doc_id and text are counted in ``copies``. The model is
    small, so documents' terms meet it where they are read and only sums move.
    """
    text = F.coalesce("text", F.lit(""))
    # Two steps, or hash and count would be worked out again for every term.
    found = (docs.select("doc_id", F.xxhash64(text).alias("text_hash"),
                         word_count(F.col("text")).alias("tokens"),
                         terms(F.col("text")).alias("terms"))
             .select("doc_id", "text_hash", "tokens", F.explode("terms").alias("term"))
             .join(F.broadcast(model), "term"))
    sums = [F.sum(F.col("weights")[i]).alias(f"s{i}") for i in range(len(domains))]
    scored = found.groupBy("doc_id", "text_hash").agg(
        F.max("tokens").alias("tokens"), F.count(F.when(F.col("term") == "", 1)).alias("copies"),
        *sums)
    # Copies of a row have added up their scores.
    logs = [F.col(f"s{i}") / F.col("copies") for i in range(len(domains))]
    best = F.greatest(*logs) if len(logs) > 1 else logs[0]
    scored = scored.withColumn("odds", F.array(*[F.exp(x - best) for x in logs]))
    share = F.expr("transform(odds, x -> x / aggregate(odds, 0D, (a, y) -> a + y))")
    return scored.select("doc_id", "text_hash", "tokens", "copies", share.alias("posterior"))


def fit_rates(scored: DataFrame, domains: list[str], weights: Mapping[str, float]) -> DataFrame:
    """Sampling rates by rounded posterior: ``cell`` and ``rate``.

    ``weights`` are the domains' target shares. The total is set so that the
    domain of the largest share keeps its tokens. Documents with nearly equal
    posteriors get equal rates, so the fit runs over one row for each
    different rounded posterior. Each step of projected gradient descent on
    the squared error of domain totals is one aggregation; rates start at one
    and never fall below zero.
    """
    spark = scored.sparkSession
    stored = f"{scratch_path(spark, 'mix')}/cells"
    (scored.groupBy(cell(F.col("posterior")).alias("cell"))
     .agg(F.sum(F.col("tokens") * F.col("copies")).cast("double").alias("tokens"))
     .write.parquet(stored))
    cells = spark.read.parquet(stored)
    shares = [F.col("cell")[i] / GRID for i in range(len(domains))]
    moves: list[list[float]] = []

    def rated() -> DataFrame:
        """Every step so far, replayed for each cell."""
        if not moves:
            return cells.withColumn("rate", F.lit(1.0))
        steps = F.expr("array(" + ", ".join(
            f"array({', '.join(f'{x!r}D' for x in m)})" for m in moves) + ")")
        return cells.withColumn("rate", F.aggregate(steps, F.lit(1.0), lambda rate, step: F.greatest(
            F.lit(0.0), rate + sum((p * step[i] for i, p in enumerate(shares)), F.lit(0.0)))))

    def totals() -> list[float]:
        row = rated().agg(*[F.sum(F.col("tokens") * F.col("rate") * p) for p in shares]).first()
        return [x or 0.0 for x in row]

    now = totals()
    scale = [max(x, 1.0) for x in now]
    wanted = [weights[d] / sum(weights.values()) for d in domains]
    main = max(range(len(domains)), key=wanted.__getitem__)
    target = [now[main] * w / wanted[main] for w in wanted]
    for _ in range(STEPS):
        errors = [t - x for t, x in zip(target, now)]
        if max(map(abs, errors)) <= TOLERANCE * sum(target):
            break
        moves.append([float(e / s) for e, s in zip(errors, scale)])
        now = totals()
    return rated().select("cell", "rate")


def cell(posterior: Column) -> Column:
    return F.transform(posterior, lambda p: F.round(p * GRID).cast("int"))


def mix(docs: DataFrame, labels: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """A sampling rate for every row of ``docs`` (doc_id, text).

    Returns doc_id, text_hash, tokens, posterior (in the order of ``weights``)
    and rate. A null text counts as empty and has one token. Without any
    labels all domains are equally likely.
    """
    spark, domains = docs.sparkSession, list(weights)
    stored = f"{scratch_path(spark, 'mix')}/posteriors"
    posteriors(docs, train(docs, labels, domains), domains).write.parquet(stored)
    scored = spark.read.parquet(stored)
    rates = fit_rates(scored, domains, weights)
    return (scored.withColumn("cell", cell(F.col("posterior"))).join(rates, "cell")
            .withColumn("copy", F.explode(F.expr("sequence(1L, copies)")))
            .select("doc_id", "text_hash", "tokens", "posterior", "rate"))


def sample_by_rate(docs: DataFrame, rated: DataFrame) -> DataFrame:
    """The rows of ``docs`` drawn at their rates, all columns kept.

    A hash of doc_id and text decides, so a repeated run draws the same rows.
    A rate above one counts as one: no document is repeated.
    """
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                         F.col("doc_id").alias("id"),
                         F.xxhash64(F.coalesce("text", F.lit(""))).alias("hash"))
    draw = F.pmod(F.xxhash64("doc_id", "text_hash", F.lit("draw")), F.lit(1 << 30)) / (1 << 30)
    drawn = rated.where(draw < F.col("rate")).select("doc_id", "text_hash").distinct()
    kept = packed.join(drawn, F.col("id").eqNullSafe(F.col("doc_id"))
                       & (F.col("hash") == F.col("text_hash")), "left_semi")
    return kept.select("row.*")
