"""Stream jobs run to the end of their input: the stream script and the consumer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake import storage
from eventlake.schemas import ENVELOPE
from eventlake.sources.lake import Lake
from eventlake.sources.registry import read_registry
from eventlake.sources.tables import stream_table, table_path
from eventlake.streaming import job
from eventlake.streaming.consumer import start_consumer
from eventlake.streaming.fan_out import run_stream_script
from eventlake.streaming.ingest import drain

AVRO_TOPIC = "avro_envelopes"
AVAILABLE_NOW = {"availableNow": True}


def stream_fan_out(spark: SparkSession, data_dir: str, tap_format: str = "console") -> DataFrame:
    """Run the lake sink and the three console taps off one source; return the lake."""
    registry = read_registry(spark, data_dir)
    source = stream_table(spark, table_path(data_dir, AVRO_TOPIC), ENVELOPE)
    run = storage.run_folder(spark, "stream_fan_out")
    lake = f"{run}/lake"
    run_stream_script(
        spark, source, lake, f"{run}/checkpoints", fmt="avro", registry=registry,
        tap_format=tap_format, trigger=AVAILABLE_NOW,
    )
    return spark.read.parquet(lake)


def consume_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the Avro topic from the earliest record into a folder; return what was consumed."""
    registry = read_registry(spark, data_dir)
    source = stream_table(spark, table_path(data_dir, AVRO_TOPIC), ENVELOPE)
    run = storage.run_folder(spark, "consume_user_events")
    out = f"{run}/consumed"
    drain(start_consumer(source, registry, f"{run}/checkpoint", sink="parquet", path=out, trigger=AVAILABLE_NOW))
    return spark.read.parquet(out)


def run_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingestion command over both topics' archives, each into a lake of its own, and return both lakes."""
    run = storage.run_folder(spark, "run_stream_job")
    avro = {"ENVELOPES": table_path(data_dir, AVRO_TOPIC), "SCHEMAS": table_path(data_dir, "event_schemas")}
    json = {"ENVELOPES": table_path(data_dir, "json_envelopes"), "EVENT_FORMAT": "JSON", "KAFKA_TOPIC": "user-events-json"}
    lakes = []
    for fmt, settings in (("avro", avro), ("json", json)):
        folders = {"LAKE": f"{run}/{fmt}", "CHECKPOINT": f"{run}/{fmt}-checkpoint"}
        job.main(settings | folders | {"UNTIL": "now"})
        lakes.append(Lake(spark, folders["LAKE"]).rows().select(F.lit(fmt).alias("format"), "*"))
    return lakes[0].unionByName(lakes[1], allowMissingColumns=True)
