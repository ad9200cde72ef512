"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps; all but
the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.decontamination import drop_leaks
from eventlake.llm.language import fit_languages, identify_languages
from eventlake.llm.packing import pack
from eventlake.llm.personal_data import redact
from eventlake.llm.simhash import drop_near_duplicates
from eventlake.llm.staging import stage


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter, or far from every language of the labelled ones."""
    known = identify_languages(docs.select(F.struct("*").alias("row"), "text"), fit_languages(docs))
    return known.filter(~F.col("prediction.rejected")).select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def keep_clear_of_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return redact(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return pack(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", keep_clear_of_benchmark),
    ("personal_data", redact_personal_data),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is stored before the next one reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, data_dir), name)
    return docs
