"""The lake ingestion as a command: ``python -m eventlake.streaming.job``.

It takes its settings from the environment, with defaults in brackets:

    EVENT_FORMAT         avro (framed), avro-bare or json, in any case [avro]
    KAFKA_BOOTSTRAP      brokers [localhost:9092]
    KAFKA_TOPIC          topic [user-events]
    SCHEMA_REGISTRY_URL  schema registry, for Avro formats [http://localhost:8081]
    SCHEMA_SUBJECT       whose latest schema is the reader's [user-events-value]
    S3_ENDPOINT          object store [http://localhost:9000]
    S3_BUCKET, S3_PREFIX where the lake lies in it [data-lake, user-events]
    CHECKPOINT           the lake's checkpoint; required, on durable storage

Instead of these services it can use files that all executors reach:

    ENVELOPES            archived topic records in place of KAFKA_BOOTSTRAP
    SCHEMAS              a table of schemas in place of SCHEMA_REGISTRY_URL
    LAKE                 any folder in place of the object store
    UNTIL                "now" to stop once the input of the start is done, else it runs on
"""

from __future__ import annotations

import json
import os
from collections.abc import Mapping
from urllib.parse import quote
from urllib.request import urlopen

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators.decode import check_format
from eventlake.schemas import ENVELOPE, REGISTRY
from eventlake.sources.lake import Lake
from eventlake.sources.registry import Registry, read_registry
from eventlake.sources.tables import stream_table
from eventlake.streaming.ingest import drain, ingest_events, read_kafka

DEFAULTS = {
    "EVENT_FORMAT": "avro",
    "KAFKA_BOOTSTRAP": "localhost:9092",
    "KAFKA_TOPIC": "user-events",
    "SCHEMA_REGISTRY_URL": "http://localhost:8081",
    "SCHEMA_SUBJECT": "user-events-value",
    "S3_ENDPOINT": "http://localhost:9000",
    "S3_BUCKET": "data-lake",
    "S3_PREFIX": "user-events",
}


def fetch_registry(url: str, subject: str) -> Registry:
    """Every version of a subject from a schema registry service."""

    def get(path: str):
        with urlopen(f"{url.rstrip('/')}/subjects/{quote(subject, safe='')}/versions{path}", timeout=30) as answer:
            return json.load(answer)

    versions = [get(f"/{version}") for version in get("")]
    return Registry.from_rows(
        {"schema_id": v["id"], "subject": v["subject"], "version": v["version"], "schema_json": v["schema"]} for v in versions
    )


def _source(spark: SparkSession, settings: Mapping[str, str]) -> DataFrame:
    if "ENVELOPES" not in settings:
        return read_kafka(spark, settings["KAFKA_BOOTSTRAP"], settings["KAFKA_TOPIC"])
    return stream_table(spark, settings["ENVELOPES"], ENVELOPE).filter(F.col("topic") == settings["KAFKA_TOPIC"])


def _lake_path(spark: SparkSession, settings: Mapping[str, str]) -> str:
    if "LAKE" in settings:
        return settings["LAKE"]
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop.set("fs.s3a.endpoint", settings["S3_ENDPOINT"])
    hadoop.set("fs.s3a.path.style.access", "true")
    return f"s3a://{settings['S3_BUCKET']}/{settings['S3_PREFIX'].strip('/')}"


def main(environment: Mapping[str, str] = os.environ) -> None:
    """Run the job; unusable settings are refused before any query starts. An empty setting counts as unset."""
    settings = DEFAULTS | {name: value for name, value in environment.items() if value}
    fmt = check_format(settings["EVENT_FORMAT"])
    if "CHECKPOINT" not in settings:
        raise ValueError("set CHECKPOINT to a folder on durable storage; it belongs to the lake")
    spark = SparkSession.builder.appName("eventlake").getOrCreate()
    registry = None
    if fmt != "json":
        subject = settings["SCHEMA_SUBJECT"]
        schemas = settings.get("SCHEMAS")
        registry = (
            read_registry(spark, spark.read.schema(REGISTRY).parquet(schemas)) if schemas
            else fetch_registry(settings["SCHEMA_REGISTRY_URL"], subject)
        )
    now = settings.get("UNTIL", "").lower() == "now"
    query = ingest_events(
        spark, _source(spark, settings), Lake(spark, _lake_path(spark, settings)).sink(), settings["CHECKPOINT"], fmt=fmt,
        registry=registry, subject=settings["SCHEMA_SUBJECT"], trigger={"availableNow": True} if now else None,
    )
    drain(query)


if __name__ == "__main__":
    main()
