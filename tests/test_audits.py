"""Jobs that look for gaps, doubles and bursts, against plain statements of their rules."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from eventlake.functions.requests import request_fields
from eventlake.operators.accounts import similar_accounts
from eventlake.operators.coverage import archive_coverage
from eventlake.operators.decode import decode_framed_events, decode_json_events
from eventlake.plans import events, publish, users
from eventlake.sources.migration import migrate_json_events
from eventlake.sources.registry import read_registry
from eventlake.sources.tables import read_table
from eventlake.streaming.bursts import signup_bursts


def runs_by_sorting(offsets):
    found = []
    for offset in sorted(set(offsets)):
        if found and offset == found[-1][1] + 1:
            found[-1][1] = offset
        else:
            found.append([offset, offset, offset - found[-1][1] - 1 if found else None])
    return set(map(tuple, found))


@pytest.mark.parametrize("size", [1, 4, 10, 1 << 20])
def test_coverage_of_any_gaps(spark, size):
    choose = random.Random(size)
    archived = {("a", 0): list(range(100)), ("a", 1): [5], ("b", 0): [0, 1, 2, 7_000_000_000, 7_000_000_001]}
    for partition in range(2, 12):
        archived["a", partition] = [k for k in range(60) if choose.random() < partition / 13] + [30, 30]
    rows = [(t, p, k) for (t, p), offsets in archived.items() for k in offsets]
    got = defaultdict(set)
    for topic, partition, *run in archive_coverage(spark.createDataFrame(rows, "topic string, partition int, offset long"), size).collect():
        got[topic, partition].add(tuple(run))
    assert got == {place: runs_by_sorting(offsets) for place, offsets in archived.items()}


def test_coverage_of_the_archives(spark, data_dir):
    offsets = defaultdict(list)
    for table in ("avro_envelopes", "json_envelopes"):
        for row in read_table(spark, data_dir, table).select("topic", "partition", "offset").collect():
            offsets[row["topic"], row["partition"]].append(row["offset"])
    expected = {(*place, *run) for place, held in offsets.items() for run in runs_by_sorting(held)}
    got = [tuple(r) for r in events.archive_coverage(spark, data_dir).collect()]
    assert len(got) == len(expected) and set(got) == expected


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b))) and len(b) == len(a) + 1


def test_similar_emails(spark):
    choose = random.Random(4)
    emails = ["", "a", "B", "é", "É", "aa", "aaa", "aab", "abb", "ab", "ba", "😀a", "😀b", " a", "a ", "x" * 300, "x" * 299, "X" * 300]
    emails += ["".join(choose.choices("abC@", k=choose.randint(1, 5))) for _ in range(150)]
    rows = [(k, "n", e) for k, e in enumerate(emails)]
    expected = set()
    for (a, _, x), (b, _, y) in combinations(rows, 2):
        if x.lower() == y.lower() or one_edit(x.lower(), y.lower()):
            expected.add((a, b, x, y, int(x.lower() != y.lower())))
    got = [tuple(r) for r in similar_accounts(spark.createDataFrame(rows, "id long, name string, email string")).collect()]
    assert len(got) == len(expected) and set(got) == expected


def rows_generated(node):
    """Rows that exploding arrays made in an executed plan."""
    kind = node.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return rows_generated(node.executedPlan())
    if kind.endswith("QueryStageExec"):
        return rows_generated(node.plan())
    own = node.metrics().apply("numOutputRows").value() if kind == "GenerateExec" else 0
    return own + sum(rows_generated(node.children().apply(k)) for k in range(node.children().size()))


def test_emails_like_no_other_take_few_rows(spark):
    choose = random.Random(5)
    emails = ["".join(choose.choices("abcdefgh", k=300)) + "@example.com" for _ in range(200)]
    emails += [emails[0][:100] + "x" + emails[0][100:], emails[1][:200] + "x" + emails[1][201:]]
    found = similar_accounts(spark.createDataFrame(list(enumerate(emails)), "id long, email string"))
    assert {(r.id_a, r.id_b, r.edits) for r in found.collect()} == {(0, 200, 1), (1, 201, 1)}
    assert 0 < rows_generated(found._jdf.queryExecution().executedPlan()) < 50 * len(emails)


def bursts_by_sorting(requests):
    """Bursts of (seq, email, time) rows."""
    found, by_email = set(), defaultdict(list)
    for _, email, at in set(requests):
        by_email[email].append(at)
    for email, times in by_email.items():
        series = []
        for at in [*sorted(times), None]:
            if series and (at is None or at - series[-1] >= timedelta(hours=1)):
                if len(series) > 1:
                    found.add((email, series[0], series[-1], len(series)))
                series = []
            series.append(at)
    return found


def test_bursts_of_the_request_log(spark, data_dir):
    valid, _, email = request_fields(F.col("body"))
    log = read_table(spark, data_dir, "registration_requests").select("seq", email.alias("email"), "received_at", valid.alias("valid"))
    rows = [tuple(r) for r in log.filter("valid").drop("valid").collect()]
    got = [tuple(r) for r in users.signup_bursts(spark, data_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == bursts_by_sorting(rows) and got


def test_burst_ends_after_a_pause_of_an_hour(spark):
    start = spark.sql("SELECT timestamp '1969-12-31 22:30:00'").first()[0]
    minutes = [0, 59, 118, 178, 179, 300, 360, 420, 421]
    rows = [(k, "", start + timedelta(minutes=m)) for k, m in enumerate(minutes)] + [(0, "", start)]
    got = {tuple(r) for r in signup_bursts(spark.createDataFrame(rows, "seq long, email string, received_at timestamp")).collect()}
    assert got == bursts_by_sorting(rows) and len(got) == 3


def test_migrated_events(spark, data_dir):
    source = read_table(spark, data_dir, "json_envelopes")
    names = ["id", "name", "email", "created_at"]
    decoded = decode_json_events(source, keep=["partition", "offset"]).dropna(subset=names)
    expected = {(r.partition, r.offset): tuple(r[n] for n in names) for r in decoded.collect()}
    moved = publish.migrate_json_topic(spark, data_dir)
    registry = read_registry(spark, data_dir)
    read_back = decode_framed_events(moved, registry, keep=["source_partition", "source_offset", "key"]).collect()
    assert len(read_back) == len(expected)
    assert {(r.source_partition, r.source_offset): tuple(r[n] for n in names) for r in read_back} == expected
    assert all(bytes(r.key).decode() == r.email and r.schema_id == 1 for r in read_back)


def test_migration_publishes_each_record_once(spark, small_dir, tmp_path):
    source, record = read_table(spark, small_dir, "json_envelopes"), read_registry(spark, small_dir).schemas[1]
    records = source.select("partition", "offset").distinct().count()
    for part in (source.filter("offset % 2 = 0"), source, source):
        migrate_json_events(part, record, 1, str(tmp_path))
    published, quarantined = (spark.read.parquet(f"{tmp_path}/{name}") for name in ("published", "quarantine"))
    assert published.count() + quarantined.count() == records
    assert published.unionByName(quarantined, True).select("source_partition", "source_offset").distinct().count() == records
