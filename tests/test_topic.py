from collections import Counter, defaultdict

from eventlake.plans import events as plans
from eventlake.sources.tables import read_table, read_users
from tests import brute_force as bf


def _decoded(spark, data_dir):
    schemas = bf.schemas_of(read_table(spark, data_dir, "event_schemas").collect())
    reader = ["id", "name", "email", "created_at", "source"]
    out = []
    for e in read_table(spark, data_dir, "avro_envelopes").collect():
        fields, sid, err = bf.decode_framed(e.value, schemas, reader, {"source": "unknown"})
        out.append((e, fields, sid, err))
    return out


def test_dedupe_keeps_one_row_per_record(spark, data_dir):
    env = read_table(spark, data_dir, "avro_envelopes")
    got = plans.dedupe_topic_records(spark, data_dir)
    assert got.count() == env.select("topic", "partition", "offset").distinct().count()
    assert got.groupBy("topic", "partition", "offset").count().filter("count > 1").count() == 0


def test_frame_report_counts_every_row(spark, data_dir):
    expected = Counter(((err or "ok"), sid) for _, _, sid, err in _decoded(spark, data_dir))
    got = {(r.outcome, r.schema_id): r.records for r in plans.frame_error_report(spark, data_dir).collect()}
    assert got == dict(expected)


def test_delivery_and_reconciliation_match_brute_force(spark, data_dir):
    users = {r.id: r for r in read_users(spark, data_dir).collect()}
    records = {}
    for e, fields, _, err in _decoded(spark, data_dir):
        if err is None:
            records[(e.partition, e.offset)] = (fields, e.timestamp)
    by_id = defaultdict(list)
    for (p, o), (f, ts) in records.items():
        by_id[f["id"]].append((ts, p, o, f))
    report = {r.id: r for r in plans.delivery_report(spark, data_dir).collect()}
    assert set(report) == set(users)
    for uid, u in users.items():
        matches = sorted((ts, p, o) for ts, p, o, f in by_id.get(uid, []) if f["email"] == u.email)
        r = report[uid]
        if matches:
            assert (r.status, r.partition, r.offset, r.copies) == ("delivered", matches[0][1], matches[0][2], len(matches))
        else:
            assert (r.status, r.partition, r.offset, r.copies) == ("missing", None, None, 0)
    issues = {}
    for uid in set(users) | set(by_id):
        recs = by_id.get(uid, [])
        if uid in users and not recs:
            issues[uid] = ("no_event", 0)
        elif uid not in users:
            issues[uid] = ("unknown_user", len(recs))
        elif any(f["name"] != users[uid].name or f["email"] != users[uid].email for _, _, _, f in recs):
            issues[uid] = ("mismatch", len(recs))
    got = {r.id: (r.issue, r.records) for r in plans.reconcile_users_events(spark, data_dir).collect()}
    assert got == issues


def test_tap_shows_payload_text(spark, data_dir):
    got = sorted((r.partition, r.offset, r.raw_value) for r in plans.tap_raw(spark, data_dir).collect())
    env = read_table(spark, data_dir, "avro_envelopes").collect()
    want = sorted((e.partition, e.offset, None if e.value is None else e.value.decode("utf-8", "replace")) for e in env)
    assert got == want
