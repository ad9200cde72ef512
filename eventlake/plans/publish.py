"""Publishing jobs: build, encode, partition and publish user-created events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake import storage
from eventlake.operators import decode, topic
from eventlake.operators.events import (
    build_user_created as build_events,
    encode_framed_events as encode_framed,
    encode_json_events as encode_json,
    topic_partition,
)
from eventlake.sources.migration import migrate_json_events
from eventlake.sources.registry import read_registry
from eventlake.sources.tables import read_table, read_users
from eventlake.sources.topics import publish_events

AVRO_TOPIC = "avro_envelopes"
TOPIC_NAME = "user-events"
JSON_TOPIC_NAME = "user-events-json"
# The record schema the project ships: id, name, email, created_at.
FIRST_SCHEMA = 1


def build_user_created(spark: SparkSession, data_dir: str) -> DataFrame:
    """One user-created event per stored user, stamped with the publish time."""
    return build_events(read_users(spark, data_dir))


def assign_topic_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic partition the producer would choose for each stored user's key."""
    users = read_users(spark, data_dir).select("id", F.col("email").cast("binary").alias("key"))
    return users.select("id", "key", topic_partition(F.col("key")).alias("partition"))


def encode_json_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON payloads for the JSON topic, one per stored user."""
    events = build_events(read_users(spark, data_dir))
    return encode_json(events, keep=["id", "created_at"]).select("id", "key", "value", "created_at")


def encode_framed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-encode every schema-1 record of the Avro topic; the bytes must round-trip."""
    registry = read_registry(spark, data_dir)
    decoded = decode.decode_framed_events(
        read_table(spark, data_dir, AVRO_TOPIC), registry, reader=FIRST_SCHEMA, keep=["partition", "offset"]
    ).filter((F.col("error").isNull()) & (F.col("schema_id") == FIRST_SCHEMA))
    return encode_framed(decoded, registry.schemas[FIRST_SCHEMA], FIRST_SCHEMA, keep=["partition", "offset"])


def _framed_user_events(spark: SparkSession, data_dir: str, users: DataFrame) -> DataFrame:
    registry = read_registry(spark, data_dir)
    events = build_events(users)
    framed = encode_framed(events, registry.schemas[FIRST_SCHEMA], FIRST_SCHEMA, keep=["id", "created_at"])
    return framed.withColumn("partition", topic_partition(F.col("key")))


def _publish_and_read_back(spark: SparkSession, rows: DataFrame, name: str, topic_name: str) -> DataFrame:
    # The publish time is taken once: the outbox is written, then read back,
    # so the returned rows are exactly the published ones.
    outbox = f"{storage.run_folder(spark, name)}/outbox"
    publish_events(rows, outbox, topic_name)
    return spark.read.parquet(outbox).drop("topic")


def publish_user_created(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one framed Avro event per stored user, keyed by email, to the topic outbox."""
    rows = _framed_user_events(spark, data_dir, read_users(spark, data_dir))
    published = _publish_and_read_back(spark, rows, "publish_user_created", TOPIC_NAME)
    return published.select("id", "key", "value", "created_at", "partition")


def replay_missing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-publish events, derived from stored rows, for users whose event never reached the topic."""
    registry = read_registry(spark, data_dir)
    decoded = decode.decode_framed_events(read_table(spark, data_dir, AVRO_TOPIC), registry, keep=[])
    missing = topic.users_without_events(read_users(spark, data_dir), decoded)
    rows = _framed_user_events(spark, data_dir, missing)
    published = _publish_and_read_back(spark, rows, "replay_missing_events", TOPIC_NAME)
    return published.select("id", "key", "value", "created_at")


def migrate_json_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the JSON topic's events as framed Avro, and return what was published."""
    folder = storage.run_folder(spark, "migrate_json_topic")
    record = read_registry(spark, data_dir).schemas[FIRST_SCHEMA]
    migrate_json_events(read_table(spark, data_dir, "json_envelopes"), record, FIRST_SCHEMA, folder)
    return spark.read.parquet(f"{folder}/published").select("source_partition", "source_offset", "key", "value", "partition")
