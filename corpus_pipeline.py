"""From raw documents to packed training windows, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; all but
the last keep the columns of ``documents``.  ``run`` writes every stage as
Parquet to the session's shared work folder and reads it back for the next one,
so a failure later on costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import mixing, packing, personal_data, queries, simhash, toxicity
from encore.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = toxicity.train(docs, queries.read(spark, data_dir, "labels"))
    return toxicity.score(docs, model).where("toxicity < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.without_near_duplicates(docs, words=4, distance=4)


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by surrogates and bring ``n_chars`` up to date."""
    replaced = personal_data.replace_personal_data(docs, queries.surrogate_key(spark))
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents of each source as often as its weight asks for."""
    return mixing.mixed_documents(docs, weights=(5, 2, 1), most_repeats=3)


def pack_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack token ids into training windows."""
    return packing.pack(docs, queries.tokenizer_file(), size=queries.WINDOW)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    folder = new_run_dir(spark, "corpus")
    docs = queries.read(spark, data_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
