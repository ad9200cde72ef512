"""Moving the JSON topic's events to the Avro topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake import storage
from eventlake.operators.decode import decode_json_events
from eventlake.operators.events import encode_framed_events, topic_partition
from eventlake.sources.registry import AvroRecord
from eventlake.sources.topics import publish_events

PLACE = ["source_partition", "source_offset"]


def migrate_json_events(
    envelopes: DataFrame,
    record: AvroRecord,
    schema_id: int,
    folder: str,
    topic: str = "user-events",
    event_format: str = "parquet",
    event_options: dict | None = None,
) -> None:
    """Publish JSON events as framed Avro; records that the schema can't hold go to ``<folder>/quarantine``.

    A JSON record is known by its partition and offset, so archive copies count
    once. ``<folder>/published`` tells which ones are done: it holds the
    published records themselves, or only their places with
    ``event_format="kafka"``. A repeated run publishes none of them again; one
    that breaks off between Kafka and this note does, as Kafka is written at least once.
    """
    spark, published, quarantine = envelopes.sparkSession, f"{folder}/published", f"{folder}/quarantine"
    records = envelopes.select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), "value"
    ).distinct()
    for done in (published, quarantine):
        if storage.exists(spark, f"{done}/_SUCCESS"):
            records = records.join(spark.read.parquet(done).select(*PLACE), PLACE, "left_anti")
    # Decoded once, and from here on independent of what the run adds to the folder.
    decoded = storage.run_folder(spark, "json-records")
    decode_json_events(records, keep=[*PLACE, "value"]).write.parquet(decoded)
    events = spark.read.parquet(decoded)
    fits = F.forall(F.array(*(F.col(f).isNotNull() for f in ("id", "name", "email", "created_at"))), lambda ok: ok)
    events.filter(~fits).select(*PLACE, "value").write.mode("append").parquet(quarantine)
    framed = encode_framed_events(events.filter(fits), record, schema_id, keep=PLACE)
    framed = framed.withColumn("partition", topic_partition(F.col("key")))
    publish_events(framed, published, topic, event_format, event_options)
    if event_format.lower() == "kafka":
        framed.select(*PLACE).write.mode("append").parquet(published)
