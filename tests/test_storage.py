"""State on a default file system that is not the local disk, and registries with foreign schemas."""

import pytest
from pyspark.sql import functions as F

from eventlake.operators.decode import decode_framed_events
from eventlake.operators.events import avro_payload
from eventlake.sources.registry import Registry, read_registry
from eventlake.sources.signup_store import SignupStore
from eventlake.sources.tables import read_table


@pytest.fixture
def mounted(spark, tmp_path):
    """Paths without a scheme lead to a mounted folder, which the local path of the same name doesn't."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    conf.set("fs.viewfs.mounttable.c.link./state", f"file://{tmp_path}")
    conf.set("fs.defaultFS", "viewfs://c/")
    yield "/state/signup"
    conf.set("fs.defaultFS", before)


def test_state_survives_a_second_start(spark, mounted):
    # Made-up sign-up requests, one of them invalid.
    requests = spark.createDataFrame([(1, '{"name":"A","email":"a@x"}'), (2, "{}")], "seq long, body string")
    users = spark.createDataFrame([(5, "B", "b@x")], "id long, name string, email string")
    store = SignupStore(spark, mounted)
    store.create(users)
    assert store.apply(requests, 0)
    again = SignupStore(spark, mounted)
    again.create()
    assert not again.apply(requests, 0)
    assert sorted(r.id for r in again.users().collect()) == [5, 6]
    assert [r.seq for r in again.rejects().collect()] == [2]


def test_foreign_schemas_only_affect_their_own_records(spark, small_dir):
    registry = read_registry(spark, small_dir)
    foreign = {7: '"string"', 8: '{"type":"record","name":"R","fields":[{"name":"u","type":["null","long"]}]}'}
    rows = [{"schema_id": k, "subject": "other", "version": k, "schema_json": v} for k, v in foreign.items()]
    registry = Registry({**registry.schemas, **Registry.from_rows(rows).schemas}, registry.versions)
    topic = read_table(spark, small_dir, "avro_envelopes").filter("value IS NOT NULL").limit(20)
    strange = topic.limit(1).withColumn("value", F.unhex(F.lit("000000000700")))
    errors = [r.error for r in decode_framed_events(topic.union(strange), registry).collect()]
    assert errors.count("unreadable_schema") == 1 and errors.count(None) > 10


def test_a_null_id_leaves_its_neighbours_exact(spark, small_dir):
    record = read_registry(spark, small_dir).schemas[1]
    # Made-up events; the first id needs more than 53 bits.
    rows = [(9007199254740993, "A", "a@x", "t"), (None, "B", "b@x", "t")]
    events = spark.createDataFrame(rows, "id long, name string, email string, created_at string").coalesce(1)
    values = events.select("id", avro_payload(record, 1).alias("value")).collect()
    registry = read_registry(spark, small_dir)
    decoded = decode_framed_events(spark.createDataFrame(values, "was long, value binary"), registry, keep=["was"])
    assert {r.was: r.id for r in decoded.collect()} == {9007199254740993: 9007199254740993, None: None}
