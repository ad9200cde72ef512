"""Publishing events: to a Kafka topic, or to an envelope folder standing in for one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def publish_events(
    events: DataFrame,
    target: str,
    topic: str,
    fmt: str = "parquet",
    options: dict | None = None,
    mode: str = "append",
) -> None:
    """Write keyed events (``key``, ``value`` and optionally ``partition``) to a topic.

    ``fmt="kafka"`` writes to the brokers named in ``options``
    (``kafka.bootstrap.servers``; needs Spark's Kafka connector). Any other
    format appends the rows, with a ``topic`` column, to the folder ``target``
    as an outbox that a relay or a later job can replay. Delivery is at least
    once: a retried task may write a record twice.
    """
    rows = events.withColumn("topic", F.lit(topic))
    if fmt.lower() == "kafka":
        cols = ["topic", "key", "value"] + (["partition"] if "partition" in events.columns else [])
        writer = rows.select(*cols).write.format("kafka")
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.save()
        return
    writer = rows.write.mode(mode).format(fmt)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(target)
