"""Bursts of sign-up requests for one email, as scripts and broken clients send them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlake.functions.requests import request_fields

PAUSE_SECONDS = 3600
VALID = "seq long, email string, received_at timestamp"


def keep_valid_requests(requests: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Stream the valid requests' ``seq, email, received_at`` into a folder, each input row once across restarts."""
    if not checkpoint:
        raise ValueError("a checkpoint location is required for the request stream")
    valid, _, email = request_fields(F.col("body"))
    rows = requests.select("seq", email.alias("email"), "received_at", valid.alias("valid")).filter("valid").drop("valid")
    writer = rows.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_valid_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(VALID).parquet(path)


def signup_bursts(valid: DataFrame, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """``email, first_at, last_at, requests``: series of requests for an email, each less than the pause after the one before.

    Requests with the same ``seq`` count once, and a single request is no burst.
    The result doesn't depend on the order in which requests arrive.
    """
    pause = pause_seconds * 1_000_000
    at = F.unix_micros("received_at")
    # Requests within one slice of time are closer than the pause, so even an
    # email that is posted all the time has few rows once slices are summed up.
    slices = (
        valid.dropDuplicates(["seq"])
        .groupBy("email", F.floor(at / F.lit(pause).cast("decimal(20,0)")).alias("slice"))
        .agg(F.min(at).alias("first"), F.max(at).alias("last"), F.count("*").alias("n"))
    )
    in_order = Window.partitionBy("email").orderBy("slice")
    starts = F.coalesce(F.col("first") - F.lag("last").over(in_order) >= pause, F.lit(True))
    series = slices.withColumn("starts", starts).withColumn("burst", F.count_if("starts").over(in_order))
    return (
        series.groupBy("email", "burst")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("requests"))
        .filter("requests > 1")
        .select("email", F.timestamp_micros("first").alias("first_at"), F.timestamp_micros("last").alias("last_at"), "requests")
    )
