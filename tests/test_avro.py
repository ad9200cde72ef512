import pytest
from pyspark.sql import functions as F

from eventlake.operators.decode import decode_bare_events, decode_framed_events, resolve_event_versions
from eventlake.operators.events import encode_framed_events
from eventlake.sources.registry import Registry, parse_record_schema, read_registry
from eventlake.sources.tables import read_table
from tests import brute_force as bf

V1 = '{"type":"record","name":"UserCreated","fields":[{"name":"id","type":"long"},{"name":"name","type":"string"},{"name":"email","type":"string"},{"name":"created_at","type":"string"}]}'
V2 = '{"type":"record","name":"UserCreated","fields":[{"name":"id","type":"long"},{"name":"name","type":"string"},{"name":"email","type":"string"},{"name":"created_at","type":"string"},{"name":"source","type":"string","default":"unknown"}]}'

# Bare schema-1 records and their fields, made up for the test.
RECORDS = [
    ("020a416c69636522616c696365406578616d706c652e636f6d32323032342d30312d30315430303a30303a30302b30303a3030",
     (1, "Alice", "alice@example.com", "2024-01-01T00:00:00+00:00")),
    ("d804085a6fc3ab0c7a40782e696f00", (300, "Zoë", "z@x.io", "")),
    ("01000000", (-1, "", "", "")),
    ("feffffffffffffffff01000000", (9223372036854775807, "", "", "")),
    ("ffffffffffffffffff01000000", (-9223372036854775808, "", "", "")),
]
TRUNCATED = "020a416c69636522616c"


@pytest.fixture(scope="module")
def registry():
    return Registry.from_rows([
        {"schema_id": 1, "subject": "user-events-value", "version": 1, "schema_json": V1},
        {"schema_id": 2, "subject": "user-events-value", "version": 2, "schema_json": V2},
    ])


def _frame(sid, hexrec):
    return bytes([0]) + sid.to_bytes(4, "big", signed=True) + bytes.fromhex(hexrec)


def test_bare_records_decode_to_their_fields(spark, registry):
    rows = [(i, bytes.fromhex(h)) for i, (h, _) in enumerate(RECORDS)] + [(99, bytes.fromhex(TRUNCATED)), (100, None), (101, b"")]
    df = spark.createDataFrame(rows, "offset long, value binary")
    got = {r.offset: r for r in decode_bare_events(df, registry.schemas[1], keep=["offset"]).collect()}
    for i, (_, fields) in enumerate(RECORDS):
        assert (got[i].id, got[i].name, got[i].email, got[i].created_at) == fields
        assert got[i].error is None
    assert got[99].error == "bad_record" and got[99].id is None
    assert got[100].error == "null_value"
    assert got[101].error == "bad_record"


def test_framed_value_read_as_bare_gives_the_header_row(spark, registry):
    df = spark.createDataFrame([(0, _frame(1, RECORDS[0][0])), (1, bytes([1, 0, 0, 0]))], "offset long, value binary")
    got = {r.offset: r for r in decode_bare_events(df, registry.schemas[1], keep=["offset"]).collect()}
    assert (got[0].id, got[0].name, got[0].email, got[0].created_at) == (0, "", "", "")
    assert (got[1].id, got[1].name) == (-1, "")


def test_framed_decoding_checks_in_order(spark, registry):
    rows = [
        (0, _frame(1, RECORDS[0][0])),
        (1, _frame(2, RECORDS[1][0] + "0c6d6f62696c65")),  # schema 2 adds source "mobile"
        (2, None),
        (3, b""),
        (4, bytes([0, 0, 0])),
        (5, bytes([1]) + _frame(1, RECORDS[0][0])[1:]),
        (6, _frame(3, RECORDS[0][0])),
        (7, _frame(1, TRUNCATED)),
        (8, _frame(1, "03")),  # negative length of name
    ]
    df = spark.createDataFrame(rows, "offset long, value binary")
    got = {r.offset: r for r in decode_framed_events(df, registry, keep=["offset"]).collect()}
    assert (got[0].id, got[0].name, got[0].source, got[0].schema_id, got[0].error) == (1, "Alice", "unknown", 1, None)
    assert (got[1].name, got[1].source, got[1].schema_id) == ("Zoë", "mobile", 2)
    assert [got[k].error for k in range(2, 9)] == [
        "null_value", "too_short", "too_short", "bad_magic", "unknown_schema", "bad_record", "bad_record"]
    assert got[6].schema_id == 3 and got[5].schema_id is None and got[4].schema_id is None
    assert all(got[k].id is None and got[k].email is None for k in range(2, 9))


def test_fail_fast_stops_at_a_bad_frame(spark, registry):
    df = spark.createDataFrame([(0, _frame(1, RECORDS[0][0])), (1, b"\x07")], "offset long, value binary")
    with pytest.raises(Exception, match="undecodable"):
        decode_framed_events(df, registry, mode="FAILFAST", keep=["offset"]).collect()
    assert decode_framed_events(df.limit(1), registry, mode="FAILFAST", keep=["offset"]).count() == 1


def test_schema_one_reader_drops_source(spark, registry):
    df = spark.createDataFrame([(1, _frame(2, RECORDS[1][0] + "0c6d6f62696c65"))], "offset long, value binary")
    row = resolve_event_versions(df, registry, 1, keep=["offset"]).first()
    assert row.writer_schema_id == 2 and "source" not in row.asDict() and row.name == "Zoë"


def test_unsupported_schema_is_rejected_up_front():
    with pytest.raises(ValueError):
        parse_record_schema('{"type":"record","name":"x","fields":[{"name":"a","type":["null","long"]}]}')


def test_decoding_matches_brute_force_over_the_topic(spark, data_dir):
    registry = read_registry(spark, data_dir)
    schema_rows = read_table(spark, data_dir, "event_schemas").collect()
    schemas = bf.schemas_of(schema_rows)
    reader = [f.name for f in registry.latest("user-events-value").fields]
    envelopes = read_table(spark, data_dir, "avro_envelopes")
    got = sorted(
        (r.partition, r.offset, r.id, r.name, r.email, r.created_at, r.source, r.schema_id, r.error)
        for r in decode_framed_events(envelopes, registry, keep=["partition", "offset"]).collect()
    )
    expected = []
    for e in envelopes.collect():
        fields, sid, err = bf.decode_framed(e.value, schemas, reader, {"source": "unknown"})
        f = fields or {}
        expected.append((e.partition, e.offset, f.get("id"), f.get("name"), f.get("email"), f.get("created_at"),
                         f.get("source"), sid, err))
    assert got == sorted(expected)


def test_re_encoding_reproduces_the_topic_bytes(spark, data_dir):
    registry = read_registry(spark, data_dir)
    envelopes = read_table(spark, data_dir, "avro_envelopes").withColumn("original", F.col("value"))
    decoded = decode_framed_events(envelopes, registry, reader=1, keep=["original"]).filter(
        F.col("error").isNull() & (F.col("schema_id") == 1))
    encoded = encode_framed_events(decoded, registry.schemas[1], 1, keep=["original"])
    rows = encoded.collect()
    assert rows
    assert all(r.value == r.original for r in rows)


def test_encoding_edge_values_round_trips(spark, registry):
    rows = [(i, *fields) for i, (_, fields) in enumerate(RECORDS)]
    df = spark.createDataFrame(rows, "k long, id long, name string, email string, created_at string")
    encoded = encode_framed_events(df, registry.schemas[1], 1, keep=["k"])
    got = {r.k: r.value for r in encoded.collect()}
    for i, (h, _) in enumerate(RECORDS):
        assert got[i] == _frame(1, h)


def test_filters_on_the_envelope_reach_the_scan(spark, small_dir):
    envelopes = read_table(spark, small_dir, "avro_envelopes")
    decoded = decode_framed_events(envelopes, read_registry(spark, small_dir), keep=["partition"]).filter("partition = 3")
    plan = decoded._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(partition,3)" in plan and "timestamp" not in plan


def test_damaged_text_is_replaced(spark, registry):
    # A made-up record whose name is one byte that no UTF-8 text holds.
    rows = [(0, bytes.fromhex("0202ff0000")), (1, bytes.fromhex(RECORDS[1][0]))]
    df = spark.createDataFrame(rows, "offset long, value binary").coalesce(1)
    got = {r.offset: r.name for r in decode_bare_events(df, registry.schemas[1], keep=["offset"]).collect()}
    assert got == {0: "�", 1: "Zoë"}
