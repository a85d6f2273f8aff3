"""The operators applied to whole tables, each as a job of (session, folder of tables)."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from basketry.llm import (alignment, contamination, exact, languages, mixing, packing, pseudonyms,
                          sharding, similar_sets, token_counts, token_files, vector_codes, vectors)
from basketry.session import scratch_path
from basketry.sources.tables import table_path

SHARDS = 40
# Tokenizer files, below the folder that TOKENIZER_DIR names.
WORD_TOKENIZER, BYTE_TOKENIZER = "word_bpe_49k.json", "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
WORD_END, BYTE_END = 1, 0
# Documents of one in so many are kept from training the language model.
HELD_OUT = 5
# Target shares of the training mix.
MIX = {"good": 0.97, "poor": 0.03, "toxic": 0.0}
# The session setting that holds the secret key of pseudonyms.
PSEUDONYM_KEY = "spark.basketry.pseudonymKey"

MARK_EXACT_COPIES_SQL = """
WITH normal AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                             'abcdefghijklmnopqrstuvwxyz') AS body
    FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(body) AS text_sha256
FROM normal WINDOW same AS (PARTITION BY body)
"""


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_tokenizer(name: str) -> str:
    """The text of a tokenizer file."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def read_piece_model() -> bytes:
    """The contents of the SentencePiece model."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_TOKENIZER), "rb") as file:
        return file.read()


def store_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as binary token files in the shared folder and read them back."""
    return token_files.corpus_token_files(
        _read(spark, root, "documents"), scratch_path(spark, "tokens"),
        read_tokenizer(WORD_TOKENIZER), WORD_END)


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    packed = packing.pack_documents(_read(spark, root, "documents"), read_tokenizer(BYTE_TOKENIZER),
                                    BYTE_END, keep_ids=False)
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                         "offset")


def shuffle_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place every document in one of 40 training shards by a keyed permutation."""
    text = sharding.utf8(F.col("text"))
    docs = _read(spark, root, "documents").select(
        "doc_id", (F.length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    placed = sharding.shuffle_into_shards(docs, "doc_id", SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))


def mark_exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Group documents of equal text and keep the latest of each group."""
    return exact.mark_duplicates(_read(spark, root, "documents")).drop("text_hash")


def group_similar_texts(spark: SparkSession, root: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of 0.75 or more."""
    return similar_sets.similar_texts(_read(spark, root, "documents"))


def unigram_pieces(path: str) -> tuple[list[tuple[str, float]], bool]:
    """The ordinary pieces of a SentencePiece model with their scores; whether it has byte pieces."""
    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    pieces = [(model.id_to_piece(i), model.get_score(i)) for i in ids
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return pieces, any(model.is_byte(i) for i in ids)


def count_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How many unigram pieces each document takes."""
    pieces, byte_pieces = unigram_pieces(os.path.join(os.environ["TOKENIZER_DIR"],
                                                      PIECE_TOKENIZER))
    return token_counts.count_tokens(_read(spark, root, "documents"), pieces, byte_pieces)


def predict_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's main language, learned from the labelled documents of four folds in five."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT == 0
    docs = _read(spark, root, "documents").select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text", "lang")
    model = languages.log_likelihoods(languages.train(docs.where("not held_out")))
    return languages.identify(docs.drop("lang"), *model).select("doc_id", "held_out", "lang_pred", "score")


def pseudonymise_texts(spark: SparkSession, root: str) -> DataFrame:
    """Replace personal data in every document by linked pseudonyms.

    Whoever has the key (up to 64 bytes) can reverse them. It comes from the session setting
    PSEUDONYM_KEY; without one, this run makes up a key that nobody keeps.
    """
    key = spark.conf.get(PSEUDONYM_KEY, None)
    return pseudonyms.pseudonymise_documents(_read(spark, root, "documents"),
                                             key.encode() if key else secrets.token_bytes(32))


def quality_domains(spark: SparkSession, root: str) -> DataFrame:
    """The labelled documents' domains: toxic, or else good or poor by their quality."""
    domain = F.expr("CASE WHEN toxic = 1 THEN 'toxic' WHEN quality = 1 THEN 'good' "
                    "WHEN quality = 0 THEN 'poor' END")
    return (_read(spark, root, "labels").select("doc_id", domain.alias("domain"))
            .where("doc_id is not null and domain is not null"))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """The rate at which to sample each document for a mix of mostly good, non-toxic text."""
    return mixing.mix(_read(spark, root, "documents"), quality_domains(spark, root), MIX)


def group_similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Group embeddings whose cosine is 0.95 or more."""
    return vectors.similar_vectors(_read(spark, root, "embeddings"))


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold ten words in a row of a benchmark item, and how much of each is shared."""
    found = contamination.find_contamination(_read(spark, root, "documents"),
                                             _read(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def align_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer correspond in each document."""
    return alignment.align_documents(_read(spark, root, "documents"),
                                     read_tokenizer(BYTE_TOKENIZER), read_piece_model())


def code_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding as eight codebook indexes, with the error that leaves."""
    coded = vector_codes.code_vectors(_read(spark, root, "embeddings"))
    return coded.withColumnRenamed("books_sha256", "codebooks_sha256")
