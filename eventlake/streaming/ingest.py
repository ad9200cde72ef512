"""Stream-to-lake ingestion of user-created events.

Envelopes (from Kafka, or archived envelope Parquet folders) are decoded,
flattened, renamed and filtered, then appended to a Parquet lake folder. The
file sink commits each micro-batch together with the query's checkpoint, so a
restart with the same checkpoint resumes where the last run stopped and never
writes a batch twice. The plan is narrow - no shuffle, no state - so it scales
with the number of topic partitions or input files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlake import storage
from eventlake.functions.text import utf8_text
from eventlake.operators.decode import DEFAULT_SUBJECT, check_format, decode_events
from eventlake.operators.events import clean_events
from eventlake.schemas import JSON_LAKE_COLUMNS, LAKE_COLUMNS
from eventlake.sources.registry import Registry

ENVELOPE_FIELDS = ("timestamp", "partition", "offset")


def read_kafka(spark: SparkSession, bootstrap: str, topic: str, starting_offsets: str = "earliest", **options) -> DataFrame:
    """Subscribe to one Kafka topic (needs Spark's Kafka connector on the classpath)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def parsed_events(
    envelopes: DataFrame,
    fmt: str = "avro",
    registry: Registry | None = None,
    subject: str = DEFAULT_SUBJECT,
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """Decoded events with envelope metadata, before cleaning (the parsed view).

    Avro formats keep only payloads that decode; in ``FAILFAST`` mode a bad
    payload stops the query instead.
    """
    parsed = decode_events(envelopes, fmt, registry=registry, subject=subject, mode=mode, keep=list(ENVELOPE_FIELDS))
    if "error" in parsed.columns:
        parsed = parsed.filter(F.col("error").isNull()).drop("error", "schema_id")
    return parsed


def lake_rows(parsed: DataFrame) -> DataFrame:
    """Lake rows in lake column order; events without an email are dropped."""
    columns = LAKE_COLUMNS if "source" in parsed.columns else JSON_LAKE_COLUMNS
    return clean_events(parsed, columns)


def raw_view(envelopes: DataFrame) -> DataFrame:
    """The undecoded payload as text with broker timestamp, partition and offset."""
    return envelopes.select(utf8_text(F.col("value")).alias("raw_value"), *ENVELOPE_FIELDS)


def check_checkpoint(spark: SparkSession, sink_path: str, checkpoint: str | None) -> str:
    """A file sink and its checkpoint are a pair: require an explicit checkpoint,
    and refuse a new checkpoint for a lake another checkpoint already writes,
    which would silently skip batches."""
    if not checkpoint:
        raise ValueError("a checkpoint location is required for the lake sink")
    lake_log = f"{sink_path.rstrip('/')}/_spark_metadata"
    progress = f"{checkpoint.rstrip('/')}/offsets"
    if storage.exists(spark, lake_log) and not storage.exists(spark, progress):
        raise ValueError(f"{sink_path} is written under another checkpoint; reuse that checkpoint")
    return checkpoint


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**trigger) if trigger else writer


def write_lake(
    df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    partition_by: Sequence[str] | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet folder (any Hadoop URI) with its own checkpoint."""
    writer = df.writeStream.format("parquet").outputMode("append").option("path", path)
    writer = writer.option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, trigger).start()


def ingest_events(
    spark: SparkSession,
    envelopes: DataFrame,
    lake_path: str,
    checkpoint: str | None,
    fmt: str = "avro",
    registry: Registry | None = None,
    subject: str = DEFAULT_SUBJECT,
    mode: str = "PERMISSIVE",
    trigger: dict | None = None,
    partition_by: Sequence[str] | None = None,
) -> StreamingQuery:
    """Start the lake ingestion: decode, flatten, rename, filter, append.

    The format name is checked (case-insensitively) and the checkpoint required
    before anything starts. Avro formats take the registry, read once by the
    caller when the job starts; the reader schema is the subject's latest.
    """
    check_format(fmt)
    check_checkpoint(spark, lake_path, checkpoint)
    result = lake_rows(parsed_events(envelopes, fmt, registry, subject, mode))
    return write_lake(result, lake_path, checkpoint, trigger, partition_by)


def drain(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query that stops by itself (``availableNow``) and surface its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {error}")
    return query
