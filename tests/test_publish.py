import datetime as dt
import re
import zlib

from pyspark.sql import functions as F

from eventlake.functions.timefmt import iso_utc
from eventlake.operators.decode import decode_framed_events, decode_json_events
from eventlake.plans import publish as plans
from eventlake.sources.registry import read_registry
from eventlake.sources.tables import read_table, read_users

ISO = re.compile(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{6})?\+00:00$")


def test_iso_text_is_utc_in_any_session(spark):
    # Around both clock changes of New York in 2026, and before 1970.
    utc = dt.timezone.utc
    times = [dt.datetime(2026, m, d, h, 30, s, us, tzinfo=utc) for m, d in ((3, 8), (11, 1)) for h in range(1, 9)
             for s, us in ((0, 0), (5, 120))] + [dt.datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=utc)]
    micros = [((t - dt.datetime(1970, 1, 1, tzinfo=utc)) // dt.timedelta(microseconds=1),) for t in times]
    df = spark.createDataFrame(micros, "m long").select("m", iso_utc(F.timestamp_micros("m")).alias("t"))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = {r.m: r.t for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [got[m] for m, in micros] == [t.isoformat() for t in times]


def test_partition_follows_the_producer_rule(spark, data_dir):
    got = {r.id: (r.key, r.partition) for r in plans.assign_topic_partition(spark, data_dir).collect()}
    for u in read_users(spark, data_dir).collect():
        key = u.email.encode("utf-8")
        assert got[u.id] == (key, zlib.crc32(key) % 6)
    keyed = read_table(spark, data_dir, "avro_envelopes").filter(F.col("key").isNotNull()).collect()
    assert all(zlib.crc32(e.key) % 6 == e.partition for e in keyed)


def test_published_events_decode_to_the_stored_rows(spark, data_dir):
    published = plans.publish_user_created(spark, data_dir)
    registry = read_registry(spark, data_dir)
    published = published.withColumnRenamed("id", "uid").withColumnRenamed("created_at", "at")
    decoded = decode_framed_events(published, registry, keep=["uid", "at", "key", "partition"])
    stored = {r.id: r for r in read_users(spark, data_dir).collect()}
    rows = decoded.collect()
    assert len(rows) == len(stored)
    for r in rows:
        u = stored[r.uid]
        assert r.error is None and r.schema_id == 1
        assert (r.id, r.name, r.email) == (u.id, u.name, u.email)
        assert ISO.match(r.created_at) and r.created_at == r.at and r.key == u.email.encode("utf-8")
        assert r.partition == zlib.crc32(r.key) % 6


def test_json_events_round_trip(spark, data_dir):
    encoded = plans.encode_json_events(spark, data_dir).withColumnRenamed("id", "uid").withColumnRenamed("created_at", "at")
    decoded = decode_json_events(encoded, keep=["uid", "at"]).collect()
    stored = {r.id: r for r in read_users(spark, data_dir).collect()}
    assert len(decoded) == len(stored)
    for r in decoded:
        u = stored[r.uid]
        assert (r.id, r.name, r.email, r.created_at) == (u.id, u.name, u.email, r.at)


def test_replay_covers_users_without_events(spark, data_dir):
    from eventlake.plans import events
    no_event = {r.id for r in events.reconcile_users_events(spark, data_dir).collect() if r.issue == "no_event"}
    assert {r.id for r in plans.replay_missing_events(spark, data_dir).collect()} == no_event
