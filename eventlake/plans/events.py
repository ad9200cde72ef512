"""Event jobs: lake ingestion, decoding views and topic audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake import storage
from eventlake.operators import decode, topic
from eventlake.operators import coverage as archive
from eventlake.operators.quarantine import quarantine_rows
from eventlake.schemas import ENVELOPE
from eventlake.sources.registry import read_registry
from eventlake.sources.tables import read_table, read_users, stream_table, table_path
from eventlake.streaming.ingest import drain, ingest_events, raw_view

AVRO_TOPIC = "avro_envelopes"
JSON_TOPIC = "json_envelopes"
AVAILABLE_NOW = {"availableNow": True}
# The record schema the project ships: id, name, email, created_at.
FIRST_SCHEMA = 1


def _run_ingest(spark: SparkSession, data_dir: str, table: str, fmt: str, name: str) -> DataFrame:
    registry = read_registry(spark, data_dir) if fmt.lower().startswith("avro") else None
    source = stream_table(spark, table_path(data_dir, table), ENVELOPE)
    run = storage.run_folder(spark, name)
    lake, checkpoint = f"{run}/lake", f"{run}/checkpoint"
    drain(ingest_events(spark, source, lake, checkpoint, fmt=fmt, registry=registry, trigger=AVAILABLE_NOW))
    return spark.read.parquet(lake)


def ingest_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the Avro topic archive into a fresh lake and return the lake."""
    return _run_ingest(spark, data_dir, AVRO_TOPIC, "avro", "ingest_user_events")


def ingest_json_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the JSON topic archive into a fresh lake and return the lake."""
    return _run_ingest(spark, data_dir, JSON_TOPIC, "JSON", "ingest_json_events")


def _registry_and_topic(spark: SparkSession, data_dir: str, table: str = AVRO_TOPIC):
    return read_registry(spark, data_dir), read_table(spark, data_dir, table)


def decode_framed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Avro topic record decoded against the registry, read with the latest schema."""
    registry, envelopes = _registry_and_topic(spark, data_dir)
    return decode.decode_framed_events(envelopes, registry, keep=["timestamp", "partition", "offset"])


def decode_bare_avro_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payload read whole as a bare schema-1 record, as the stream job's bare path does."""
    registry, envelopes = _registry_and_topic(spark, data_dir)
    decoded = decode.decode_bare_events(envelopes, registry.schemas[FIRST_SCHEMA], keep=["partition", "offset"])
    return decoded.select("partition", "offset", "id", "name", "email", "created_at", "error")


def resolve_event_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decodable Avro records brought to schema 1's shape, with the writer's schema id."""
    registry, envelopes = _registry_and_topic(spark, data_dir)
    resolved = decode.resolve_event_versions(envelopes, registry, FIRST_SCHEMA, keep=["partition", "offset"])
    return resolved.select("partition", "offset", "writer_schema_id", "id", "name", "email", "created_at")


def decode_json_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every JSON topic record decoded against the fixed event schema."""
    envelopes = read_table(spark, data_dir, JSON_TOPIC)
    return decode.decode_json_events(envelopes, keep=["timestamp", "partition", "offset"])


def tap_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Avro topic payload as UTF-8 text with its broker metadata."""
    return raw_view(read_table(spark, data_dir, AVRO_TOPIC))


def quarantine_json_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the JSON topic records that the lake leaves out, with the reason, to a folder of their own."""
    path = f"{storage.run_folder(spark, 'quarantine_json_events')}/quarantine"
    quarantine_rows(read_table(spark, data_dir, JSON_TOPIC)).write.parquet(path)
    return spark.read.parquet(path)


def frame_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Avro topic records counted by decode outcome and schema id."""
    registry, envelopes = _registry_and_topic(spark, data_dir)
    return topic.frame_error_report(decode.decode_framed_events(envelopes, registry, keep=[]))


def dedupe_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Avro topic archive with archive copies removed; producer retries stay."""
    return topic.dedupe_topic_records(read_table(spark, data_dir, AVRO_TOPIC))


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored user: delivered or missing, with the first matching record."""
    registry, envelopes = _registry_and_topic(spark, data_dir)
    decoded = decode.decode_framed_events(envelopes, registry, keep=["partition", "offset", "timestamp"])
    return topic.delivery_report(read_users(spark, data_dir), decoded)


def reconcile_users_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored users against published events: ids with no event, unknown users, mismatches."""
    registry, envelopes = _registry_and_topic(spark, data_dir)
    decoded = decode.decode_framed_events(envelopes, registry, keep=["partition", "offset", "timestamp"])
    return topic.reconcile_users_events(read_users(spark, data_dir), decoded)


def daily_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """New users per UTC day in the lake that the Avro topic fills, and the running total."""
    return topic.daily_signups(ingest_user_events(spark, data_dir))


def archive_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The runs of offsets that the archives of both topics hold, and how many records are missing between them."""
    return archive.archive_coverage(read_table(spark, data_dir, AVRO_TOPIC).union(read_table(spark, data_dir, JSON_TOPIC)))
