"""Avro binary encoding: vectorized functions to read and write batches of flat records.

Avro writes a ``long`` or ``int`` as a zigzag varint (seven bits per byte,
least significant group first, high bit set on every byte but the last) and a
``string`` or ``bytes`` value as a ``long`` byte count followed by the bytes.

All records of an Arrow batch are read together, field by field: NumPy steps
through the batch's value buffer with one position per record. Writing fills
the value buffer of the result in the same way.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import functions as F

# The functions below run on executors; ship their code with the UDF so the
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Error labels of a framed payload, in the order they are checked.
NULL_VALUE = "null_value"
TOO_SHORT = "too_short"
BAD_MAGIC = "bad_magic"
UNKNOWN_SCHEMA = "unknown_schema"
UNREADABLE_SCHEMA = "unreadable_schema"
BAD_RECORD = "bad_record"

# Spark type of each supported Avro type.
SPARK_TYPES = {"null": "string", "boolean": "boolean", "int": "int", "long": "long", "string": "string", "bytes": "binary"}

ARROW_TYPES = {
    "null": pa.string(), "boolean": pa.bool_(), "int": pa.int32(), "long": pa.int64(), "string": pa.string(), "bytes": pa.binary(),
}

# Longest varint Avro accepts for a long (64 bits) and an int (32 bits).
LONG_MAX_BYTES = 10
INT_MAX_BYTES = 5


def _bytes_of(values: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all values, and where each value starts and ends in them."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    edges = np.frombuffer(offsets, dtype=np.int32)[values.offset : values.offset + len(values) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(1, dtype=np.uint8)
    return data, edges[:-1], edges[1:]


def _inside(start: np.ndarray, length: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` bytes lie in one of the spans, which are in order and apart."""
    edges = np.stack([start, start + length], axis=1).ravel()
    gaps = np.diff(edges, prepend=0, append=size)
    return np.repeat(np.arange(len(gaps)) % 2 == 1, gaps)


def _binary(data: np.ndarray, length: np.ndarray, valid: np.ndarray | None = None) -> pa.Array:
    """Binary values of these lengths, one after the other in ``data``."""
    offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
    bitmap = None if valid is None else pa.py_buffer(np.packbits(valid, bitorder="little"))
    return pa.Array.from_buffers(pa.binary(), len(length), [bitmap, pa.py_buffer(offsets), pa.py_buffer(data)])


def _varints(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Up to ten bytes for each number, and how many of them it takes."""
    unsigned = ((numbers << 1) ^ (numbers >> 63)).view(np.uint64)
    groups = unsigned[:, None] >> (np.arange(LONG_MAX_BYTES, dtype=np.uint64) * np.uint64(7))
    count = np.maximum((groups > 0).sum(axis=1), 1)
    digits = (groups & np.uint64(0x7F)).astype(np.uint8) | np.uint8(0x80)
    digits[np.arange(len(numbers)), count - 1] &= 0x7F
    return digits, count


def frame_header(schema_id: int) -> bytes:
    """A zero byte and the schema id as 4 big-endian bytes."""
    return b"\x00" + (schema_id & 0xFFFFFFFF).to_bytes(4, "big")


def record_writer(types: tuple[str, ...], schema_id: int | None):
    """A vectorized UDF encoding a struct of the record's fields, framed when ``schema_id`` is given.

    A record with a null in a field of another type than ``null`` is null.
    """
    header = frame_header(schema_id) if schema_id is not None else b""

    def write(fields: pa.Array) -> pa.Array:
        columns = [(c, t) for c, t in zip(fields.flatten(), types) if t != "null"]
        valid = np.ones(len(fields), dtype=bool)
        for column, _ in columns:
            valid &= column.is_valid().to_numpy(zero_copy_only=False)
        n = int(valid.sum())

        # Every part has a length for each record, and either rows of bytes or one text after the other.
        parts = [(np.full(n, len(header)), np.tile(np.frombuffer(header, dtype=np.uint8), (n, 1)), None)]
        for column, kind in columns:
            column = column.filter(pa.array(valid))
            if kind == "boolean":
                parts.append((np.ones(n, dtype=np.int64), column.cast(pa.uint8()).to_numpy()[:, None], None))
            elif kind in ("int", "long"):
                digits, count = _varints(column.cast(pa.int64()).to_numpy())
                parts.append((count, digits, None))
            elif n:
                data, start, end = _bytes_of(column)
                digits, count = _varints(end - start)
                parts += [(count, digits, None), (end - start, None, data[start[0] : end[-1]])]

        length = np.zeros(len(fields), dtype=np.int64)
        length[valid] = sum(part[0] for part in parts)
        out = np.zeros(int(length.sum()), dtype=np.uint8)
        at = (np.cumsum(length) - length)[valid]
        for count, digits, text in parts:
            if text is not None:
                out[_inside(at, count, len(out))] = text
            else:
                for k in range(int(count.max(initial=0))):
                    longer = count > k
                    out[at[longer] + k] = digits[longer, k]
            at = at + count
        return _binary(out, length, valid)

    return F.arrow_udf(write, "binary")


def _read_numbers(data: np.ndarray, at: np.ndarray, end: np.ndarray, bits: int) -> tuple[np.ndarray, ...]:
    """A number from each position: its value, the next position, and whether it is whole and not too long."""
    value, open_ = np.zeros(len(at), dtype=np.uint64), np.ones(len(at), dtype=bool)
    for k in range(INT_MAX_BYTES if bits == 32 else LONG_MAX_BYTES):
        here = open_ & (at < end)
        if not here.any():
            break
        byte = np.where(here, data.take(at, mode="clip"), 0)
        value |= (byte & 0x7F).astype(np.uint64) << np.uint64(7 * k)
        open_ &= ~here | (byte >= 0x80)
        at = at + here
    if bits == 32:
        value &= np.uint64(0xFFFFFFFF)
    return (value >> np.uint64(1)).view(np.int64) ^ -(value & np.uint64(1)).view(np.int64), at, ~open_


def _read_records(data: np.ndarray, at: np.ndarray, end: np.ndarray, types: tuple[str, ...]) -> tuple[np.ndarray, list[pa.Array]]:
    """One flat record from each position: which ones are whole, and the fields of those."""
    whole, found = np.ones(len(at), dtype=bool), []
    for kind in types:
        value = length = None
        if kind == "boolean":
            whole &= at < end
            value, at = data.take(at, mode="clip") == 1, at + 1
        elif kind != "null":
            value, at, ended = _read_numbers(data, at, end, 32 if kind == "int" else 64)
            whole &= ended
            if kind in ("string", "bytes"):
                whole &= (value >= 0) & (value <= end - at)
                value, length = at, np.where(whole, value, 0)
                at = at + length
        found.append((value, length))

    def column(value: np.ndarray | None, length: np.ndarray | None) -> pa.Array:
        if value is None:
            return pa.nulls(int(whole.sum()), pa.string())
        if length is None:
            return pa.array(value[whole])
        return _binary(data[_inside(value[whole], length[whole], len(data))], length[whole])

    return whole, [column(*f) for f in found]


def _as_type(column: pa.Array, kind: str) -> pa.Array:
    try:
        return column.cast(ARROW_TYPES[kind])
    except pa.ArrowInvalid:  # bytes that are no UTF-8
        return pa.array([b.decode("utf-8", "replace") for b in column.to_pylist()], pa.string())


def _promotable(wf: AvroField, rf: AvroField) -> bool:
    if wf.type == rf.type:
        return True
    return (wf.type, rf.type) in {("int", "long"), ("string", "bytes"), ("bytes", "string")}


def _resolution(reader: AvroRecord, writer: AvroRecord) -> list[tuple[int | None, object]]:
    """Avro schema resolution for one writer: for each reader field, the writer
    field it reads (by name) or the reader's default; extra writer fields drop."""
    plan = []
    for rf in reader.fields:
        wf = writer.field(rf.name)
        if wf is not None:
            if not _promotable(wf, rf):
                raise ValueError(f"writer field {wf.name!r} of type {wf.type} cannot be read as {rf.type}")
            plan.append((writer.field_names.index(rf.name), None))
        elif rf.has_default:
            default = rf.default.encode("utf-8") if rf.type == "bytes" and isinstance(rf.default, str) else rf.default
            plan.append((None, default))
        else:
            raise ValueError(f"reader field {rf.name!r} has no default and the writer schema lacks it")
    return plan


def _layout(reader: AvroRecord, writer: AvroRecord | None):
    """How to read a writer's records as the reader's; None if they can't be."""
    try:
        return writer and (tuple(f.type for f in writer.fields), _resolution(reader, writer))
    except ValueError:
        return None


def record_reader(reader: AvroRecord, writers: dict[int, AvroRecord | None], framed: bool):
    """A vectorized UDF reading payloads into the reader's fields plus schema_id and error."""
    layouts = {wid: _layout(reader, w) for wid, w in writers.items()}
    fields = [(f.name, f.type) for f in reader.fields]
    ddl = ", ".join(f"`{name}` {SPARK_TYPES[kind]}" for name, kind in fields) + ", schema_id int, error string"

    def read(values: pa.Array) -> pa.Array:
        data, start, end = _bytes_of(values)
        error = np.full(len(values), None, dtype=object)
        readable = values.is_valid().to_numpy(zero_copy_only=False)
        error[~readable] = NULL_VALUE
        ids = np.zeros(len(values), dtype=np.int32)  # bare payloads have a single writer, number 0
        if framed:
            head = data.take(start[:, None] + np.arange(5), mode="clip")
            ids = np.ascontiguousarray(head[:, 1:]).view(">i4").ravel().astype(np.int32)
            for label, failed in ((TOO_SHORT, end - start < 5), (BAD_MAGIC, head[:, 0] != 0)):
                error[readable & failed] = label
                readable = readable & ~failed
            start = start + 5
            error[readable & ~np.isin(ids, list(layouts))] = UNKNOWN_SCHEMA

        places, columns = [], [[] for _ in fields]
        for wid in layouts.keys() & set(np.unique(ids[readable]).tolist()):
            rows = np.flatnonzero(readable & (ids == wid))
            if layouts[wid] is None:
                error[rows] = UNREADABLE_SCHEMA
                continue
            types, plan = layouts[wid]
            whole, found = _read_records(data, start[rows], end[rows], types)
            error[rows[~whole]] = BAD_RECORD
            places.append(rows[whole])
            for column, (_, kind), (source, default) in zip(columns, fields, plan):
                column.append(
                    _as_type(found[source], kind) if source is not None
                    else pa.repeat(pa.scalar(default, ARROW_TYPES[kind]), len(places[-1]))
                )

        error = pa.array(error, pa.string())
        failed = np.flatnonzero(error.is_valid())
        order = pa.array(np.argsort(np.concatenate([*places, failed])))
        result = [
            pa.concat_arrays([*column, pa.nulls(len(failed), ARROW_TYPES[kind])]).take(order)
            for column, (_, kind) in zip(columns, fields)
        ]
        schema_id = pa.array(ids, mask=~readable if framed else np.ones(len(ids), dtype=bool))
        return pa.StructArray.from_arrays([*result, schema_id, error], [name for name, _ in fields] + ["schema_id", "error"])

    return F.arrow_udf(read, ddl)
