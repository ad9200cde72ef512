"""The topic consumer as a stream: each record's key as text with its decoded event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlake.operators.decode import DEFAULT_SUBJECT, decode_framed_events
from eventlake.sources.registry import Registry
from eventlake.streaming.taps import show_rows

CONSUMED_COLUMNS = [
    "key", "id", "name", "email", "created_at", "source", "error", "partition", "offset", "timestamp",
]


def consumed_events(envelopes: DataFrame, registry: Registry, subject: str = DEFAULT_SUBJECT, mode: str = "PERMISSIVE") -> DataFrame:
    """Key as UTF-8 text plus the record read with the subject's latest schema.

    In ``PERMISSIVE`` mode bad frames give null fields and an error label; in
    ``FAILFAST`` mode the first bad frame fails the query.
    """
    keyed = envelopes.withColumn("__key", F.col("key").cast("string"))
    decoded = decode_framed_events(
        keyed, registry, subject=subject, mode=mode, keep=["__key", "partition", "offset", "timestamp"]
    )
    return decoded.withColumnRenamed("__key", "key").select(*CONSUMED_COLUMNS)


def start_consumer(
    envelopes: DataFrame,
    registry: Registry,
    checkpoint: str,
    sink: str = "console",
    path: str | None = None,
    mode: str = "PERMISSIVE",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Consume from the earliest offset, then resume from the checkpoint's progress.

    ``sink`` is ``console`` (print each batch's first records) or a file format writing to ``path``.
    """
    if not checkpoint:
        raise ValueError("a checkpoint location is required to resume consumption")
    writer = consumed_events(envelopes, registry, mode=mode).writeStream.outputMode("append")
    writer = writer.option("checkpointLocation", checkpoint)
    if sink == "console":
        writer = writer.foreachBatch(show_rows())
    else:
        writer = writer.format(sink).option("path", path)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
