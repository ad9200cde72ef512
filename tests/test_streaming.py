import pytest
from pyspark.sql import functions as F

from eventlake import storage
from eventlake.plans import events, streams
from eventlake.schemas import ENVELOPE
from eventlake.sources.registry import read_registry
from eventlake.sources.tables import read_table, stream_table
from eventlake.streaming.ingest import drain, ingest_events, lake_rows, parsed_events
from eventlake.streaming.taps import start_tap

NOW = {"availableNow": True}


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stream_lake_equals_the_batch_result(spark, small_dir):
    registry = read_registry(spark, small_dir)
    batch = lake_rows(parsed_events(read_table(spark, small_dir, "avro_envelopes"), "avro", registry))
    assert _rows(events.ingest_user_events(spark, small_dir)) == _rows(batch)
    json_batch = lake_rows(parsed_events(read_table(spark, small_dir, "json_envelopes"), "json"))
    assert _rows(events.ingest_json_events(spark, small_dir)) == _rows(json_batch)


def test_restart_adds_new_input_once(spark, small_dir):
    registry = read_registry(spark, small_dir)
    env = read_table(spark, small_dir, "avro_envelopes")
    run = storage.run_folder(spark, "restart-test")
    inbox, lake, cp = f"{run}/inbox", f"{run}/lake", f"{run}/cp"
    env.filter(F.col("offset") % 2 == 0).write.parquet(f"{inbox}/a")

    def once():
        src = stream_table(spark, f"{inbox}/*", ENVELOPE)
        drain(ingest_events(spark, src, lake, cp, fmt="avro", registry=registry, trigger=NOW))
        return spark.read.parquet(lake).count()

    first = once()
    assert once() == first
    env.filter(F.col("offset") % 2 == 1).write.parquet(f"{inbox}/b")
    assert once() > first
    assert _rows(spark.read.parquet(lake)) == _rows(lake_rows(parsed_events(env, "avro", registry)))


def test_checkpoint_and_format_are_checked_before_start(spark, small_dir):
    src = stream_table(spark, f"{small_dir}/avro_envelopes.parquet", ENVELOPE)
    run = storage.run_folder(spark, "checks")
    with pytest.raises(ValueError):
        ingest_events(spark, src, f"{run}/lake", None)
    with pytest.raises(ValueError):
        ingest_events(spark, src, f"{run}/lake", f"{run}/cp", fmt="protobuf")
    assert not spark.streams.active


def test_a_new_checkpoint_over_an_old_lake_is_refused(spark, small_dir):
    registry = read_registry(spark, small_dir)
    run = storage.run_folder(spark, "pair")
    src = stream_table(spark, f"{small_dir}/avro_envelopes.parquet", ENVELOPE)
    drain(ingest_events(spark, src, f"{run}/lake", f"{run}/cp1", registry=registry, trigger=NOW))
    with pytest.raises(ValueError):
        ingest_events(spark, src, f"{run}/lake", f"{run}/cp2", registry=registry, trigger=NOW)


def test_fan_out_taps_do_not_change_the_lake(spark, small_dir):
    lake = streams.stream_fan_out(spark, small_dir, tap_format="memory")
    assert _rows(lake) == _rows(events.ingest_user_events(spark, small_dir))
    assert spark.table("raw_tap").count() == read_table(spark, small_dir, "avro_envelopes").count()
    assert spark.table("result_tap").count() == lake.count()


def test_tap_shows_rows(spark, small_dir):
    src = stream_table(spark, f"{small_dir}/avro_envelopes.parquet", ENVELOPE)
    q = start_tap(src.select("offset"), "offsets_tap", fmt="memory", trigger=NOW)
    q.awaitTermination()
    assert spark.table("offsets_tap").count() == read_table(spark, small_dir, "avro_envelopes").count()


def test_consumer_keeps_keys_as_text(spark, small_dir):
    got = streams.consume_user_events(spark, small_dir)
    env = read_table(spark, small_dir, "avro_envelopes")
    assert got.count() == env.count()
    keys = {r.key for r in got.collect()}
    assert {None if e.key is None else e.key.decode("utf-8") for e in env.collect()} == keys


def test_fail_fast_stops_the_lake_query_at_a_bad_frame(spark, small_dir):
    registry = read_registry(spark, small_dir)
    run = storage.run_folder(spark, "failfast")
    src = stream_table(spark, f"{small_dir}/avro_envelopes.parquet", ENVELOPE)
    query = ingest_events(spark, src, f"{run}/lake", f"{run}/cp", registry=registry, mode="FAILFAST", trigger=NOW)
    with pytest.raises(Exception, match="undecodable"):
        drain(query)


def test_fan_out_ignores_an_earlier_failed_query(spark, small_dir):
    registry = read_registry(spark, small_dir)
    run = storage.run_folder(spark, "earlier-failure")
    src = stream_table(spark, f"{small_dir}/avro_envelopes.parquet", ENVELOPE)
    failing = ingest_events(spark, src, f"{run}/lake", f"{run}/cp", registry=registry, mode="FAILFAST", trigger=NOW)
    with pytest.raises(Exception):
        failing.awaitTermination()
    lake = streams.stream_fan_out(spark, small_dir, tap_format="noop")
    assert lake.count() == events.ingest_user_events(spark, small_dir).count()
