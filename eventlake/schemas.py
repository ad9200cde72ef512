"""Schemas of the tables, envelopes, events and lake rows."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Kafka record envelope as archived to Parquet (Kafka's own source adds
# ``headers``; it is not needed here).
ENVELOPE = StructType(
    [
        StructField("key", BinaryType(), True),
        StructField("value", BinaryType(), True),
        StructField("topic", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("timestamp_type", IntegerType(), True),
    ]
)

# The JSON event as the stream job reads it: four nullable fields.
JSON_EVENT = StructType(
    [
        StructField("id", LongType(), True),
        StructField("name", StringType(), True),
        StructField("email", StringType(), True),
        StructField("created_at", StringType(), True),
    ]
)

USERS = StructType(
    [
        StructField("id", LongType(), True),
        StructField("name", StringType(), True),
        StructField("email", StringType(), True),
    ]
)

REQUESTS = StructType(
    [
        StructField("seq", LongType(), True),
        StructField("received_at", TimestampType(), True),
        StructField("body", StringType(), True),
    ]
)

REGISTRY = StructType(
    [
        StructField("schema_id", IntegerType(), True),
        StructField("subject", StringType(), True),
        StructField("version", IntegerType(), True),
        StructField("schema_json", StringType(), True),
    ]
)

CORPUS = StructType(
    [
        StructField("doc_id", LongType(), True),
        StructField("text", StringType(), True),
        StructField("source", StringType(), True),
        StructField("fetched_at", TimestampType(), True),
    ]
)

STOP_WORDS = StructType([StructField("word", StringType(), True)])

LEXICON = StructType(
    [
        StructField("form", StringType(), True),
        StructField("lemma", StringType(), True),
    ]
)

EMBEDDING = ArrayType(FloatType())

# Columns of the Avro lake, in order.
LAKE_COLUMNS = ["id", "name", "email", "event_time", "source", "timestamp", "partition", "offset"]
# Columns of the JSON lake, in order (its events carry no ``source``).
JSON_LAKE_COLUMNS = ["id", "name", "email", "event_time", "timestamp", "partition", "offset"]

TABLE_SCHEMAS = {
    "user_accounts": USERS,
    "registration_requests": REQUESTS,
    "avro_envelopes": ENVELOPE,
    "json_envelopes": ENVELOPE,
    "corpus_docs": CORPUS,
    "event_schemas": REGISTRY,
    "stop_words": STOP_WORDS,
    "lemma_lexicon": LEXICON,
}
