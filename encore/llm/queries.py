"""The operators applied to whole tables of a data folder, with the results in digest form.

Each function takes ``(spark, data_dir)``, where ``data_dir`` holds
``documents.parquet``, ``labels.parquet``, ``embeddings.parquet`` and
``pages.parquet``.  Token queries read the tokenizer from the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import secrets
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import mixing, packing, personal_data, quality, repeated_text, simhash, subwords, tokens, toxicity, vector_search, warc
from encore.session import new_run_dir
from encore.sources.raw import table_path

#: Tokens of a training window.
WINDOW = 1024


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def passing_key() -> str:
    """A random secret that lasts as long as this process and is written nowhere."""
    return secrets.token_hex(32)


def surrogate_key(spark: SparkSession) -> str:
    """The secret that surrogates are derived from: the environment variable ``SURROGATE_KEY``.

    Set it to get the same surrogates in later runs.  Without it a cluster uses
    a random one, as anyone can link surrogates that a known key made; only a
    local master has a fixed one, for trials.
    """
    trial = spark.sparkContext.master.startswith("local")
    return os.environ.get("SURROGATE_KEY") or ("for trials only" if trial else passing_key())


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors closest to each query vector, exactly."""
    return vector_search.top_k(read(spark, data_dir, "embeddings"), k=20, scale=64, every=20)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of each document and whether the quality rules keep it."""
    judged = quality.judge(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, with a digest of what stays."""
    cleaned = repeated_text.remove_repeats(read(spark, data_dir, "documents"), width=100)
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix of sources at 5 : 2 : 1 takes of each document."""
    mixed = mixing.mix(read(spark, data_dir, "documents"), weights=(5, 2, 1), most_repeats=3)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a window."""
    counted = tokens.token_counts(read(spark, data_dir, "documents"), tokenizer_file())
    return counted.withColumn("over_limit", F.col("n_tokens") > WINDOW)


def packed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training windows, with a checksum of its ids."""
    pieces = packing.pack(read(spark, data_dir, "documents"), tokenizer_file(), size=WINDOW)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of each document, learnt from those that are not held out."""
    docs = read(spark, data_dir, "documents")
    scored = toxicity.score(docs.select("doc_id", "text"), toxicity.train(docs, read(spark, data_dir, "labels")))
    return scored.select(
        "doc_id",
        toxicity.held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        "worst_start",
        "worst_end",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to web archives, equal contents once, and read back.

    Length and digest of a response come from the payload that is stored; those
    of a revisit, which has none, from its headers.
    """
    path = new_run_dir(spark, "archives")
    warc.archive_pages(read(spark, data_dir, "pages"), path)
    headers = ["record_id", "record_type", "refers_to"]
    stored = warc.read_archives(spark, path, [*headers, "payload"]).where("record_type = 'response'")
    again = warc.read_archives(spark, path, [*headers, "payload_digest", "payload_length"]).where("record_type = 'revisit'")
    records = stored.select(
        *headers, warc.base32(F.sha1("payload")).alias("payload_digest"), F.octet_length("payload").cast("long").alias("payload_length")
    ).unionByName(again.withColumn("payload_digest", F.regexp_replace("payload_digest", "^sha1:", "")))
    return records.select(
        warc.page_of(F.col("record_id")).alias("page_id"),
        F.col("payload_length").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        warc.page_of(F.col("refers_to")).alias("refers_to"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of each document and the smallest id among its near copies."""
    groups = simhash.near_duplicates(read(spark, data_dir, "documents"), words=4, distance=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with personal data replaced by surrogates."""
    replaced = personal_data.replace_personal_data(read(spark, data_dir, "documents"), surrogate_key(spark))
    return replaced.select("doc_id", "text", "n_replaced")


def texts_as_subwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document as ids of a lower-case tokenizer and back, with digests of both."""
    file = tokenizer_file("word_bpe_49k.json")
    decoded = subwords.decode(subwords.encode(read(spark, data_dir, "documents"), file), file)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
