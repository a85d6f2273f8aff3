"""From raw documents to packed training sequences.

STAGES lists the steps in order. Each is a function of (session, documents,
folder of tables) and returns a DataFrame, which is stored and read again as
the next one's documents:

1. languages: drop texts in no known language (empty, or without letters).
2. copies: keep one document of each group of equal texts.
3. similar: keep one document of each group of similar texts.
4. mix: sample documents so that good, poor and toxic text reach target shares.
5. pack: tokenise what is left and pack it into sequences of 1024 tokens.

``run`` applies all of them to the table of documents. A killed run leaves the
stored results of finished stages behind; nothing is changed in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.llm import exact, languages, mixing, packing, queries, similar_sets
from basketry.session import scratch_path
from basketry.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose text is null or has no letter; all others have a main language."""
    model = languages.log_likelihoods(languages.train(docs))
    return languages.drop_unknown(docs, *model)


def keep_one_of_equal(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the latest document of each group of equal texts."""
    return exact.drop_duplicates(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of similar texts."""
    return similar_sets.drop_similar(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sample documents towards the target mix, which has no toxic text."""
    rated = mixing.mix(docs, queries.quality_domains(spark, root), queries.MIX)
    return mixing.sample_by_rate(docs, rated)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Training sequences: sequence_id, doc_ids and the token ids."""
    packed = packing.pack_documents(docs, queries.read_tokenizer(queries.BYTE_TOKENIZER),
                                    queries.BYTE_END)
    return packing.sequences(packed)


STAGES = [
    ("languages", keep_known_languages),
    ("copies", keep_one_of_equal),
    ("similar", keep_one_of_similar),
    ("mix", mix_domains),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``, storing each result."""
    folder = scratch_path(spark, "corpus")
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
