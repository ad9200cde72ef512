import json

from pyspark.sql import functions as F

from eventlake.operators.decode import decode_json_events
from eventlake.operators.quarantine import quarantine_rows
from eventlake.plans import events
from eventlake.sources.tables import read_table
from eventlake.streaming.ingest import lake_rows, parsed_events

# Payloads made up for the test: clean, partial, mistyped and broken JSON.
CASES = [
    ('{"id":1,"name":"Alice","email":"alice@example.com","created_at":"2024-01-01T00:00:00+00:00"}',
     (1, "Alice", "alice@example.com", "2024-01-01T00:00:00+00:00"), True),
    ('{"id":2,"name":"Bo"}', (2, "Bo", None, None), False),
    ('{"id":3,"email":null}', (3, None, None, None), False),
    ('{"id":4,"email":""}', (4, None, "", None), True),
    ('{"id":"x","name":"Cy","email":"c@x.io"}', (None, "Cy", "c@x.io", None), True),
    ('{"id":6,"email":"d@x.io","extra":1}', (6, None, "d@x.io", None), True),
    ('{"id":7,"email":42}', (7, None, "42", None), True),
    ('{"id":8,"Email":"e@x.io"}', (8, None, None, None), False),
    ("not json", (None, None, None, None), False),
    ("", (None, None, None, None), False),
    (None, (None, None, None, None), False),
    ('{"id":11,"email":"f@x.io"', (None, None, None, None), False),
    ('[{"id":12,"email":"g@x.io"}]', (None, None, None, None), False),
    ('{"id":13,"email":"h@x.io","created_at":"yesterday"}', (13, None, "h@x.io", "yesterday"), True),
    ('{"id":"15","email":"i@x.io"}', (None, None, "i@x.io", None), True),
    ('{\n  "email": "caf\\u00e9 \\t@x.io",\n  "id": 16\n}', (16, None, "café \t@x.io", None), True),
    ('{"id":17,"email":"j@x.io"} trailing', (None, None, None, None), False),
    ('{"id":18,"email":"k@x.io"}\r\n', (18, None, "k@x.io", None), True),
    ('{"id":19,"email":"l@x.io"}{"id":20}', (None, None, None, None), False),
    ('{"id":20,"email":"m@x.io"}}', (None, None, None, None), False),
    ('{"id":21,"email":"n@x.io"},{"id":22}', (None, None, None, None), False),
    ("{'id':22,'email':'o@x.io'}", (None, None, None, None), False),
    ('{"id":23,"email":1.50,"name":1e5}', (23, "1e5", "1.50", None), True),
    ('{"id":24,"email":"1.50","name":"x: 1.5"}', (24, "x: 1.5", "1.50", None), True),
    ('{"id":-0,"email":-0,"name":"12 \\"-0\\" : -0","created_at":-0.0}', (0, '12 "-0" : -0', "-0", "-0.0"), True),
    ('{"id":26,"email":01}', (None, None, None, None), False),
    ('{"id":27,"email":' + "9" * 5000 + '.0}', (27, None, "9" * 5000 + ".0", None), True),
    ('{"deep":' + "[" * 200_000 + "]" * 200_000 + ',"id":28,"email":2.50}', (28, None, "2.50", None), True),
    ('{"deep":' + "[" * 200_000 + ',"id":29,"email":2.50}', (None, None, None, None), False),
    ('{"many":[' + '"a\\n",1.5,' * 50_000 + '0],"id":30,"email":3.50}', (30, None, "3.50", None), True),
    # A byte that is no UTF-8, written as a surrogate.
    ('{"id":31,"name":"J\udcff","email":4.50}', (31, "J\ufffd", "4.50", None), True),
    ('{"id":32,"email":"\udcff@x.io"}', (32, None, "\ufffd@x.io", None), True),
]


def _frame(spark):
    rows = [(None if p is None else p.encode("utf-8", "surrogateescape"), i) for i, (p, _, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "value binary, offset long").withColumns(
        {"partition": F.lit(0), "timestamp": F.current_timestamp()})


def test_json_payloads_decode_permissively(spark):
    got = {r.offset: (r.id, r.name, r.email, r.created_at) for r in decode_json_events(_frame(spark)).collect()}
    for i, (_, expected, _) in enumerate(CASES):
        assert got[i] == expected, CASES[i][0]


def test_lake_keeps_rows_with_an_email_and_quarantine_takes_the_rest(spark):
    env = _frame(spark)
    lake = {r.offset for r in lake_rows(parsed_events(env, "JSON")).collect()}
    assert lake == {i for i, c in enumerate(CASES) if c[2]}
    quarantined = {r.offset: r for r in quarantine_rows(env).collect()}
    assert set(quarantined) == {i for i, c in enumerate(CASES) if not c[2]}
    assert quarantined[7].reason == "no_email" and quarantined[8].reason == "unparseable"
    assert quarantined[1].reason == "no_email" and quarantined[12].reason == "unparseable"
    assert quarantined[8].raw_value == "not json" and quarantined[9].raw_value == ""
    assert quarantined[10].raw_value is None


def test_json_jobs_survive_every_payload(spark, tmp_path):
    schemas = {"topic": F.lit("user-events-json"), "key": F.lit(b""), "timestamp_type": F.lit(0)}
    rows = _frame(spark).withColumns({**schemas, "partition": F.lit(0)})
    rows.select("key", "value", "topic", "partition", "offset", "timestamp", "timestamp_type").write.parquet(
        str(tmp_path / "json_envelopes.parquet"))
    lake = events.ingest_json_events(spark, str(tmp_path))
    assert {r.offset: r.email for r in lake.collect()} == {i: c[1][2] for i, c in enumerate(CASES) if c[2]}
    assert events.quarantine_json_events(spark, str(tmp_path)).count() == sum(not c[2] for c in CASES)


def _expected_json(value):
    """The decoding rule, stated with Python's JSON parser."""
    try:
        doc = json.loads(value.decode("utf-8"), parse_float=str) if value is not None else None
    except (ValueError, UnicodeDecodeError):
        doc = None
    if not isinstance(doc, dict):
        return (None, None, None, None)

    def text(v):
        if v is None or isinstance(v, (dict, list, bool)):
            return None if v is None else "?"
        return v if isinstance(v, str) else json.dumps(v)

    i = doc.get("id")
    ident = i if isinstance(i, int) and not isinstance(i, bool) else None
    return (ident, text(doc.get("name")), text(doc.get("email")), text(doc.get("created_at")))


def test_json_topic_matches_the_rule(spark, data_dir):
    env = read_table(spark, data_dir, "json_envelopes")
    got = {(r.partition, r.offset): (r.id, r.name, r.email, r.created_at)
           for r in decode_json_events(env, keep=["partition", "offset"]).collect()}
    for e in env.collect():
        expected = _expected_json(e.value)
        if "?" in expected:
            continue
        assert got[(e.partition, e.offset)] == expected, e.value


def test_lake_plus_quarantine_is_the_input(spark, data_dir):
    env = read_table(spark, data_dir, "json_envelopes")
    assert lake_rows(parsed_events(env, "json")).count() + quarantine_rows(env).count() == env.count()
