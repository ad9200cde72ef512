import io
import json
import os
import subprocess
import sys

import pytest

from eventlake.plans import streams
from eventlake.streaming import job


def test_both_formats(spark, small_dir):
    rows = streams.run_stream_job(spark, small_dir)
    assert rows.columns == ["format", "id", "name", "email", "event_time", "source", "timestamp", "partition", "offset"]
    counts = {r["format"]: r["count"] for r in rows.groupBy("format").count().collect()}
    assert set(counts) == {"avro", "json"}
    assert rows.filter("format = 'json' AND source IS NOT NULL").count() == 0


def test_unusable_settings_start_nothing(spark, tmp_path):
    lake = {"LAKE": f"{tmp_path}/lake", "ENVELOPES": f"{tmp_path}/none"}
    with pytest.raises(ValueError, match="format"):
        job.main({**lake, "EVENT_FORMAT": "xml", "CHECKPOINT": f"{tmp_path}/c"})
    with pytest.raises(ValueError, match="CHECKPOINT"):
        job.main({**lake, "CHECKPOINT": ""})
    assert not os.listdir(tmp_path) and not spark.streams.active


def test_registry_service(monkeypatch):
    answers = {
        "http://registry/subjects/a%2Fb/versions": [1, 3],
        "http://registry/subjects/a%2Fb/versions/1": {"id": 5, "subject": "a/b", "version": 1, "schema": "{}"},
        "http://registry/subjects/a%2Fb/versions/3": {
            "id": 7, "subject": "a/b", "version": 3,
            "schema": '{"type": "record", "name": "R", "fields": [{"name": "id", "type": "long"}]}',
        },
    }
    monkeypatch.setattr(job, "urlopen", lambda url, timeout: io.StringIO(json.dumps(answers[url])))
    registry = job.fetch_registry("http://registry/", "a/b")
    assert registry.latest_id("a/b") == 7 and registry.latest("a/b").field_names == ["id"]


def test_command_repeats_nothing(spark, small_dir, tmp_path):
    settings = {
        "EVENT_FORMAT": "Json", "KAFKA_TOPIC": "user-events-json", "ENVELOPES": f"{small_dir}/json_envelopes.parquet",
        "LAKE": f"{tmp_path}/lake", "CHECKPOINT": f"{tmp_path}/checkpoint", "UNTIL": "now", "SPARK_LOCAL_IP": "127.0.0.1",
        "PYSPARK_SUBMIT_ARGS": "--conf spark.ui.enabled=false --master local[2] pyspark-shell",
    }
    subprocess.run([sys.executable, "-m", "eventlake.streaming.job"], env=os.environ | settings, check=True, timeout=300)
    rows = spark.read.parquet(settings["LAKE"]).count()
    job.main(settings)
    assert spark.read.parquet(settings["LAKE"]).count() == rows > 0
