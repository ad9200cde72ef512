"""Rows the JSON lake ingestion leaves out, kept for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.text import utf8_text
from eventlake.operators.decode import decode_json_events

UNPARSEABLE = "unparseable"
NO_EMAIL = "no_email"


def quarantine_rows(envelopes: DataFrame) -> DataFrame:
    """``partition, offset, timestamp, raw_value, reason`` for every JSON envelope
    whose decoded email is null: ``unparseable`` when no field decodes, else
    ``no_email``. Lake rows plus these rows are the input rows."""
    decoded = decode_json_events(
        envelopes.withColumn("__raw", utf8_text(F.col("value"))), keep=["partition", "offset", "timestamp", "__raw"]
    )
    nothing = F.col("id").isNull() & F.col("name").isNull() & F.col("created_at").isNull()
    return decoded.filter(F.col("email").isNull()).select(
        "partition",
        "offset",
        "timestamp",
        F.col("__raw").alias("raw_value"),
        F.when(nothing, F.lit(UNPARSEABLE)).otherwise(F.lit(NO_EMAIL)).alias("reason"),
    )
