"""Decode event payloads: framed or bare Avro records, and JSON objects.

All decoders are narrow: one output row per input row and no shuffle, so they
run unchanged in batch jobs and micro-batches. JSON is parsed by Spark's own
reader; Avro records are read by a vectorized UDF over Arrow batches (see
``eventlake.functions.avro``), with header checks, schema resolution and
error labels done in the same pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions import avro
from eventlake.functions.json import json_object, written_numbers
from eventlake.functions.text import utf8_text
from eventlake.schemas import JSON_EVENT
from eventlake.sources.registry import AvroRecord, Registry

DEFAULT_SUBJECT = "user-events-value"
ENVELOPE_META = ("key", "topic", "partition", "offset", "timestamp", "timestamp_type")
MODES = ("PERMISSIVE", "FAILFAST")


def _check_mode(mode: str) -> str:
    m = mode.upper()
    if m not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
    return m


def _decoded(df: DataFrame, record: Column, fields: Sequence[str], keep: Sequence[str]) -> DataFrame:
    # Pack the decoded fields into a one-element array and unpack it again. The
    # generator is a boundary the optimizer does not inline across, so later
    # filters and projections read the decoded columns instead of re-running
    # the decoder; those on the other columns still reach the scan.
    packed = df.select(record.alias("__rec"), *keep)
    return packed.select(F.inline(F.array(F.struct(*(f"__rec.{f}" for f in fields)))), *keep)


def _fail_fast(df: DataFrame, error: str = "error") -> DataFrame:
    message = F.concat(F.lit("undecodable event payload: "), F.col(error))
    return df.filter(F.when(F.col(error).isNotNull(), F.raise_error(message)).otherwise(F.lit(True)))


def _keep_columns(df: DataFrame, value: str, keep: Iterable[str] | None) -> list[str]:
    if keep is None:
        return [c for c in ENVELOPE_META if c in df.columns and c != value]
    return list(keep)


def decode_framed_events(
    df: DataFrame,
    registry: Registry,
    subject: str = DEFAULT_SUBJECT,
    reader: AvroRecord | int | None = None,
    mode: str = "PERMISSIVE",
    value: str = "value",
    keep: Iterable[str] | None = None,
) -> DataFrame:
    """Decode framed Avro payloads: a zero byte, a 4-byte schema id, then the record.

    Each record is read with its writer schema from ``registry`` and resolved
    to the reader schema (default: the subject's latest version): fields match
    by name, defaults fill fields the writer lacks, and extra writer fields are
    dropped. Output columns: the reader's fields, ``schema_id`` (the framed id,
    or null when the value has no valid header), ``error`` (null on success,
    else the first failing check: null_value, too_short, bad_magic,
    unknown_schema, unreadable_schema (registered, but not convertible to the
    reader's), bad_record; the record fields are then null), and the
    ``keep`` columns (envelope metadata by default).

    In ``FAILFAST`` mode the first undecodable payload stops the job.
    """
    mode = _check_mode(mode)
    if reader is None:
        reader = registry.latest(subject)
    elif isinstance(reader, int):
        reader = registry.schemas[reader]
    keep = _keep_columns(df, value, keep)
    read = avro.record_reader(reader, registry.schemas, framed=True)
    df = _decoded(df, read(F.col(value)), [*reader.field_names, "schema_id", "error"], keep)
    return _fail_fast(df) if mode == "FAILFAST" else df


def decode_bare_events(
    df: DataFrame,
    record: AvroRecord,
    mode: str = "PERMISSIVE",
    value: str = "value",
    keep: Iterable[str] | None = None,
) -> DataFrame:
    """Decode each whole payload as one bare Avro record of ``record`` (no header).

    Bytes left after the record are ignored. ``error`` is null on success,
    ``null_value`` for a null payload, ``bad_record`` when the bytes run out or
    a length is negative; the fields are null then.
    """
    mode = _check_mode(mode)
    keep = _keep_columns(df, value, keep)
    read = avro.record_reader(record, {0: record}, framed=False)
    df = _decoded(df, read(F.col(value)), [*record.field_names, "error"], keep)
    return _fail_fast(df) if mode == "FAILFAST" else df


def resolve_event_versions(
    df: DataFrame,
    registry: Registry,
    reader_id: int,
    value: str = "value",
    keep: Iterable[str] | None = None,
) -> DataFrame:
    """Bring every decodable framed record to the shape of schema ``reader_id``.

    Rows that fail to decode are left out; ``writer_schema_id`` is the framed id.
    """
    decoded = decode_framed_events(df, registry, reader=reader_id, value=value, keep=keep)
    return decoded.filter(F.col("error").isNull()).withColumnRenamed("schema_id", "writer_schema_id").drop("error")


def decode_json_events(df: DataFrame, value: str = "value", keep: Iterable[str] | None = None) -> DataFrame:
    """Decode UTF-8 JSON payloads against the fixed four-field event schema.

    Permissive: a payload that is not one JSON object gives four nulls; each
    invalid byte sequence in it reads as U+FFFD; a key
    must match a field name exactly; a JSON number read into a text field keeps
    its written text; a string never becomes an ``id``.
    """
    keep = _keep_columns(df, value, keep)
    text = utf8_text(F.col(value))
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in JSON_EVENT)
    texts = [f.name for f in JSON_EVENT if f.dataType.simpleString() == "string"]
    read = df.select(json_object(text, fields).alias("__data"), written_numbers(text, texts).alias("__written"), *keep)
    data, written = F.col("__data"), F.col("__written")

    def exact(name: str) -> Column:
        # Spark reads 1.50 into a text field as 1.5.
        is_number = data[name].isNotNull() & written[name].rlike(r"\A-?[0-9]")
        return F.when(is_number, written[name]).otherwise(data[name])

    return read.select(*((exact(n) if n in texts else data[n]).alias(n) for n in JSON_EVENT.names), *keep)


DECODERS = ("json", "avro", "avro-bare")


def check_format(fmt: str) -> str:
    """Normalize an event format name; unknown names are rejected."""
    name = (fmt or "").strip().lower()
    if name not in DECODERS:
        raise ValueError(f"event format must be one of {DECODERS}, got {fmt!r}")
    return name


def decode_events(
    df: DataFrame,
    fmt: str,
    registry: Registry | None = None,
    subject: str = DEFAULT_SUBJECT,
    mode: str = "PERMISSIVE",
    keep: Iterable[str] | None = None,
) -> DataFrame:
    """Decode envelopes in the named format (case-insensitive): json, avro (framed) or avro-bare.

    For Avro formats the result keeps ``error``; the JSON decoder has none.
    """
    name = check_format(fmt)
    if name == "json":
        return decode_json_events(df, keep=keep)
    if registry is None:
        raise ValueError("Avro formats need the schema registry")
    if name == "avro":
        return decode_framed_events(df, registry, subject=subject, mode=mode, keep=keep)
    return decode_bare_events(df, registry.latest(subject), mode=mode, keep=keep)
