"""The whole stream script: one envelope source feeding the lake and three taps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.operators.decode import DEFAULT_SUBJECT, check_format
from eventlake.sources.registry import Registry
from eventlake.streaming.ingest import check_checkpoint, lake_rows, parsed_events, raw_view, write_lake
from eventlake.streaming.taps import await_any, start_tap


def run_stream_script(
    spark: SparkSession,
    envelopes: DataFrame,
    lake_path: str,
    checkpoint_root: str,
    fmt: str = "avro",
    registry: Registry | None = None,
    subject: str = DEFAULT_SUBJECT,
    tap_format: str = "console",
    trigger: dict | None = None,
    tap_rows: int = 20,
) -> None:
    """Start the lake sink and the raw, parsed and result taps, then wait.

    Each query has its own checkpoint under ``checkpoint_root``; the taps only
    display rows and never touch the lake. The job ends when any query stops
    or fails; with an ``availableNow`` trigger it ends once all are drained.
    """
    check_format(fmt)
    lake_checkpoint = check_checkpoint(spark, lake_path, f"{checkpoint_root.rstrip('/')}/lake")
    parsed = parsed_events(envelopes, fmt, registry, subject)
    result = lake_rows(parsed)
    queries = [write_lake(result, lake_path, lake_checkpoint, trigger, query_name=None)]
    taps = {"raw_tap": raw_view(envelopes), "parsed_tap": parsed, "result_tap": result}
    for name, frame in taps.items():
        queries.append(
            start_tap(frame, name, tap_rows, tap_format, f"{checkpoint_root.rstrip('/')}/{name}", trigger)
        )
    await_any(spark, queries, drain=bool(trigger and trigger.get("availableNow")))
