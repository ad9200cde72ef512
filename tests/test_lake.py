"""Maintenance of a lake between runs of its stream."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventlake.operators.decode import decode_bare_events
from eventlake.operators.repair import repair_lake
from eventlake.plans import events
from eventlake.schemas import ENVELOPE
from eventlake.sources.lake import Lake
from eventlake.sources.registry import read_registry
from eventlake.sources.tables import read_table, stream_table
from eventlake.streaming.ingest import drain, ingest_events, lake_rows, write_lake
from eventlake.streaming.recovery import catch_up

NOW = {"availableNow": True}


class Topic:
    """An inbox that parts of the topic's archive are moved into."""

    def __init__(self, spark, data_dir, folder):
        self.spark, self.inbox = spark, f"{folder}/inbox"
        self.registry = read_registry(spark, data_dir)
        self.envelopes = read_table(spark, data_dir, "avro_envelopes")

    def deliver(self, part, of=3):
        self.envelopes.filter(F.pmod("offset", F.lit(of)) == part).repartition(4).write.mode("append").parquet(self.inbox)

    def ingest(self, checkpoint):
        source = stream_table(self.spark, self.inbox, ENVELOPE, max_files_per_trigger=2)
        return lambda sink: ingest_events(self.spark, source, sink, checkpoint, registry=self.registry, trigger=NOW)


@pytest.fixture
def topic(spark, small_dir, tmp_path):
    return Topic(spark, small_dir, tmp_path)


def counted(rows):
    return Counter(map(tuple, rows.collect()))


@pytest.fixture(scope="module")
def whole_lake(spark, small_dir):
    return counted(events.ingest_user_events(spark, small_dir))


def test_compaction_between_runs(spark, topic, tmp_path, whole_lake, monkeypatch):
    lake, checkpoint = Lake(spark, f"{tmp_path}/lake"), f"{tmp_path}/checkpoint"
    for part in range(3):
        topic.deliver(part)
        catch_up(lake, checkpoint, topic.ingest(checkpoint))
        before, rows = lake.files(), counted(lake.rows())
        if part == 1:  # the run breaks off before it is committed
            with monkeypatch.context() as broken:
                broken.setattr(Lake, "_commit", lambda *_: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    lake.compact()
            assert lake.files() == before and counted(lake.rows()) == rows
        assert lake.compact()
        assert len(lake.files()) < len(before) and counted(lake.rows()) == rows
        assert not lake.compact() and counted(lake.rows()) == rows
    assert rows == whole_lake
    # Readers that know only the stream's own log see the same rows.
    assert counted(spark.read.parquet(lake.path)) == whole_lake


def test_large_files_are_left_alone(spark, topic, tmp_path):
    lake, checkpoint = Lake(spark, f"{tmp_path}/lake"), f"{tmp_path}/checkpoint"
    topic.deliver(0)
    catch_up(lake, checkpoint, topic.ingest(checkpoint))
    assert not lake.compact(target_bytes=100)
    assert lake.compact(target_bytes=1 << 20) and len(lake.files()) == 1


def test_lost_checkpoints(spark, topic, tmp_path, whole_lake, monkeypatch):
    lake = Lake(spark, f"{tmp_path}/lake")
    first, second, third = (f"{tmp_path}/checkpoint{k}" for k in range(3))
    topic.deliver(0)
    catch_up(lake, first, topic.ingest(first))
    lake.compact()
    early = counted(lake.rows())
    topic.deliver(1)
    with monkeypatch.context() as broken:  # the recovery breaks off once its stream has caught up
        broken.setattr(Lake, "take_over", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            catch_up(lake, second, topic.ingest(second))
    assert counted(lake.rows()) == early
    topic.deliver(2)
    for checkpoint in (second, second, third, third):
        catch_up(lake, checkpoint, topic.ingest(checkpoint))
        assert counted(lake.rows()) == whole_lake
    with pytest.raises(ValueError):
        catch_up(lake, "", topic.ingest(third))


def test_recovery_keeps_records_that_the_topic_lost(spark, topic, tmp_path, whole_lake):
    lake = Lake(spark, f"{tmp_path}/lake")
    topic.deliver(0)
    catch_up(lake, f"{tmp_path}/a", topic.ingest(f"{tmp_path}/a"))
    topic.inbox += "-later"
    topic.deliver(1)
    topic.deliver(2)
    catch_up(lake, f"{tmp_path}/b", topic.ingest(f"{tmp_path}/b"))
    assert counted(lake.rows()) == whole_lake


def test_repair_of_misread_events(spark, topic, tmp_path, whole_lake):
    lake, checkpoint = Lake(spark, f"{tmp_path}/lake"), f"{tmp_path}/checkpoint"
    topic.deliver(0, of=1)
    source = stream_table(spark, topic.inbox, ENVELOPE)
    bare = decode_bare_events(source, topic.registry.schemas[1], keep=["timestamp", "partition", "offset"])
    drain(write_lake(lake_rows(bare.filter("error IS NULL").drop("error")), lake.path, checkpoint, NOW))
    damaged = lake.rows().count()
    assert lake.rows().filter("email = ''").count() > damaged / 2
    for _ in range(2):
        repair_lake(lake, topic.envelopes, topic.registry)
        rows = counted(lake.rows().select("id", "name", "email", "event_time", "source", "timestamp", "partition", "offset"))
        assert not whole_lake - rows
        assert all(row[4] == "unknown" and any(row[1:4]) for row in rows - whole_lake)
        assert rows.total() + lake.quarantined().count() == damaged
