"""Ingestion into a lake whose files may be rewritten and whose checkpoint may get lost."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql.streaming import StreamingQuery

from eventlake import storage
from eventlake.sources.lake import Lake
from eventlake.streaming.ingest import drain

# These identify a topic record.
RECORD = ("partition", "offset")


def _paired_sink(lake: Lake, checkpoint: str) -> str:
    """The folder that a checkpoint's stream writes to.

    A new checkpoint can't go on in a folder that another one has written: the
    folder's log would take its first batches for old ones and skip them. It
    gets a folder of its own, whose name is kept in the checkpoint.
    """
    spark, note = lake.spark, f"{checkpoint.rstrip('/')}/sink"
    if storage.exists(spark, f"{note}/_SUCCESS"):
        return spark.read.text(note).first()[0]
    sink = lake.sink()
    if storage.exists(spark, f"{checkpoint}/offsets") or not storage.exists(spark, f"{sink}/_spark_metadata"):
        return sink
    sink = f"{lake.path}/_streams/{uuid.uuid4().hex[:12]}"
    spark.createDataFrame([(sink,)], "value string").coalesce(1).write.mode("overwrite").text(note)
    return sink


def catch_up(lake: Lake, checkpoint: str, ingest: Callable[[str], StreamingQuery]) -> None:
    """Bring the lake up to date; with a new checkpoint, read the whole topic again without doubling anything.

    ``ingest(sink)`` starts a query that appends to the folder ``sink`` under
    ``checkpoint`` and stops at the end of its input. If the lake's former
    checkpoint is lost, the new stream fills a folder of its own, which takes the
    lake's place once it has caught up; readers see the old rows until then. Rows
    whose records the topic no longer has are kept. After an interruption, call
    this again, with the same checkpoint or, if that one is lost too, another.
    """
    if not checkpoint:
        raise ValueError("a checkpoint location is required for the lake sink")
    sink = _paired_sink(lake, checkpoint)
    drain(ingest(sink))
    lake.take_over(sink, RECORD)
