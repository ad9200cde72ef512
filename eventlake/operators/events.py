"""Event shaping: lake rows, the user-created event, and its encodings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions import avro
from eventlake.functions.timefmt import iso_utc
from eventlake.sources.registry import AvroRecord

# Partitions of the user-events topics.
TOPIC_PARTITIONS = 6


def clean_events(parsed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Lake rows from decoded events: ``created_at`` becomes ``event_time``
    (text, never parsed) and rows without an email are dropped; an empty email
    stays."""
    out = parsed.withColumnRenamed("created_at", "event_time").filter(F.col("email").isNotNull())
    return out.select(*columns) if columns else out


def build_user_created(users: DataFrame, published_at: Column | str | None = None) -> DataFrame:
    """One user-created event per user row: ``id`` (long), ``name``, ``email`` and
    ``created_at``, the publish time as UTC ISO-8601 text.

    The publish time is the job's current time unless a time column is given.
    """
    when = F.current_timestamp() if published_at is None else (
        F.col(published_at) if isinstance(published_at, str) else published_at
    )
    return users.select(
        F.col("id").cast("long").alias("id"),
        F.col("name"),
        F.col("email"),
        iso_utc(when).alias("created_at"),
    )


def avro_payload(record: AvroRecord, schema_id: int | None = None) -> Column:
    """The Avro binary encoding of the columns named after ``record``'s fields,
    framed (zero byte and 4-byte schema id) when ``schema_id`` is given."""
    writer = avro.record_writer(tuple(f.type for f in record.fields), schema_id)
    return writer(F.struct(*(F.col(f.name) for f in record.fields)))


def encode_framed_events(events: DataFrame, record: AvroRecord, schema_id: int, keep: list[str] | None = None) -> DataFrame:
    """Key bytes (the email's UTF-8) and framed Avro payloads for event rows."""
    keep = keep or []
    return events.select(
        *keep,
        F.col("email").cast("binary").alias("key"),
        avro_payload(record, schema_id).alias("value"),
    )


def encode_json_events(events: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Key bytes and UTF-8 JSON payloads ``{"id", "name", "email", "created_at"}``."""
    keep = keep or []
    body = F.to_json(F.struct("id", "name", "email", "created_at"))
    return events.select(*keep, F.col("email").cast("binary").alias("key"), body.cast("binary").alias("value"))


def topic_partition(key: Column, partitions: int = TOPIC_PARTITIONS) -> Column:
    """The partition the producer client picks for a key: CRC-32 of the key bytes
    modulo the partition count; null for a null key (the client then chooses)."""
    return F.pmod(F.crc32(key), F.lit(partitions)).cast("int")
