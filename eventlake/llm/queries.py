"""Ready-made jobs over a folder of tables: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.credentials import BASE_RULES, find_secrets
from eventlake.llm.decontamination import find_leaks
from eventlake.llm.language import fit_languages, identify_languages
from eventlake.llm.packing import pack
from eventlake.llm.page_text import extract_text
from eventlake.llm.personal_data import KINDS, personal_data
from eventlake.llm.quality import judge
from eventlake.llm.repeats import remove_repeats
from eventlake.llm.simhash import near_duplicates
from eventlake.llm.spans import count_kind, span_list
from eventlake.llm.token_files import read_token_files, write_token_files
from eventlake.llm.url_rules import judge_urls
from eventlake.storage import run_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    pieces = pack(_table(spark, data_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def write_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus's token files, read them back, and report each document's place and checksum."""
    path = run_folder(spark, "token-files")
    write_token_files(_table(spark, data_dir, "documents"), path)
    files = read_token_files(spark, path)
    return files.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's credentials, and list where they lie."""
    base = [r.kind for r in BASE_RULES]
    found = find_secrets(_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        *(count_kind(F.col("spans"), kind).alias(f"n_{kind}") for kind in base),
        F.sha2(span_list(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
    )


def scan_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's personal data, and list where it lies; disguised data is only listed."""
    documents = _table(spark, data_dir, "documents")
    found = documents.select("doc_id", personal_data(F.col("text")).alias("spans"))
    plain = found.withColumn("plain", F.filter("spans", lambda s: ~s["disguised"]))
    return plain.select(
        "doc_id",
        *(count_kind(F.col("plain"), kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(span_list(F.col("plain")), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
    )


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document and decide whether its text is good enough to keep."""
    return judge(_table(spark, data_dir, "documents"))


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge_urls(_table(spark, data_dir, "pages")).drop("url")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    groups = near_duplicates(_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language by a model that has not seen a fixed quarter of them."""
    documents = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_languages(documents.filter(~held_out))
    predicted = identify_languages(documents.select("doc_id", "text", held_out.alias("held_out")), model)
    return predicted.select(
        "doc_id", "held_out", F.col("prediction.lang").alias("lang_pred"), "prediction.score", "prediction.rejected"
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of 200 bytes that occur elsewhere are gone."""
    cleaned = remove_repeats(_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold a benchmark text, and which."""
    leaks = find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return leaks.drop("text_hash")


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page as plain text, and its length in characters."""
    extracted = extract_text(_table(spark, data_dir, "pages"))
    return extracted.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
