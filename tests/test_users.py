import pytest
from pyspark.sql import functions as F

from eventlake.operators import users as ops
from eventlake.operators.ranking import add_buckets, number_rows
from eventlake.plans import users as plans
from eventlake.sources.signup_store import SignupStore
from eventlake.sources.tables import read_table, read_users
from tests import brute_force as bf

# Made-up sign-up requests covering the request model's rules.
REQUESTS = [
    (1, '{"name":"Alice","email":"alice@example.com"}'),
    (2, '{"name":"Bo","email":"bo@example.com"}'),
    (3, '{"name":"Al","email":"alice@example.com"}'),
    (4, '{"name":"Cy"}'),
    (5, '{"name":"Al","email":"Alice@example.com"}'),
    (6, '{"name":"","email":""}'),
    (7, '{"name":7,"email":"n@example.com"}'),
    (8, '{"name":"Di","email":"not-an-email","x":1}'),
    (9, '{"name":null,"email":"e@example.com"}'),
    (10, "oops"),
    (11, None),
    (12, "[]"),
    (13, '{"Email":"f@x.io","name":"F"}'),
    (14, '{"email":" pad@x.io\\t","name":"\\u00c9mile"}'),
    (15, '{"name":"G","email":"g@x.io"} x'),
    (2, '{"name":"Bo","email":"bo@example.com"}'),
]
OUTCOME = {1: 1, 2: 2, 3: "duplicate_email", 4: "invalid", 5: 4, 6: 5, 7: "invalid", 8: 6, 9: "invalid",
           10: "invalid", 11: "invalid", 12: "invalid", 13: "invalid", 14: 7, 15: "invalid"}


@pytest.fixture
def requests(spark):
    return spark.createDataFrame(REQUESTS, "seq long, body string")


def test_single_load_follows_the_table_rules(spark, requests):
    empty = spark.createDataFrame([], "id long, name string, email string")
    outcome = ops.judge_requests(requests, empty)
    accepted = {r.seq: r for r in outcome.accepted.collect()}
    rejected = {r.seq: r for r in outcome.rejected.collect()}
    assert set(accepted) | set(rejected) == set(OUTCOME) and not set(accepted) & set(rejected)
    for seq, expected in OUTCOME.items():
        if isinstance(expected, int):
            assert accepted[seq].id == expected
        else:
            assert rejected[seq].reason == expected
    assert rejected[3].id == 3 and rejected[3].email == "alice@example.com"
    assert rejected[4].id is None and rejected[4].body == '{"name":"Cy"}'
    assert accepted[14].email == " pad@x.io\t" and accepted[14].name == "Émile"
    assert outcome.high_water_mark == 7


def test_stored_emails_win_over_requests(spark, requests):
    stored = spark.createDataFrame([(40, "Bo", "bo@example.com")], "id long, name string, email string")
    outcome = ops.judge_requests(requests, stored)
    rejected = {r.seq: r for r in outcome.rejected.collect()}
    assert rejected[2].reason == "duplicate_email" and rejected[2].id == 42
    assert min(r.id for r in outcome.accepted.collect()) == 41


@pytest.mark.parametrize("buckets", [1, 3, 1000])
def test_numbering_is_consecutive_for_any_bucket_count(spark, buckets):
    keys = spark.createDataFrame([(k,) for k in [5, 900, 17, 3, 10_000, 11, 12, 400]], "k long")
    got = sorted((r.k, r.n) for r in number_rows(keys, "k", 100, "n", buckets=buckets).collect())
    assert [n for _, n in got] == list(range(100, 108))


def test_an_outlier_does_not_fill_a_bucket(spark):
    keys = spark.range(20_001).selectExpr("IF(id = 20000, 1000000000000, id) AS k")
    sizes = [r["count"] for r in add_buckets(keys, "k", 100).groupBy("__bucket").count().collect()]
    assert max(sizes) <= 2 * 20_001 / 100


def test_loads_match_brute_force(spark, data_dir):
    requests = {r.seq: r.body for r in read_table(spark, data_dir, "registration_requests").collect()}
    users = [tuple(r) for r in read_users(spark, data_dir).collect()]
    accepted, rejects = bf.register(requests, users)
    got_users = sorted(tuple(r) for r in plans.register_users(spark, data_dir).collect())
    assert got_users == sorted(users + [a[:3] for a in accepted])
    got_rejects = {r.seq: (r.reason, r.id) for r in plans.rejected_requests(spark, data_dir).collect()}
    assert got_rejects == rejects
    ids = {r.seq: r.id for r in plans.assign_serial_ids(spark, data_dir).collect()}
    expected_ids = {a[3]: a[0] for a in accepted}
    expected_ids.update({s: i for s, (reason, i) in rejects.items() if reason == "duplicate_email"})
    assert ids == expected_ids
    survivors = {r.seq for r in plans.enforce_unique_email(spark, data_dir).collect()}
    assert survivors == {a[3] for a in accepted}
    valid = {r.seq: (r.valid, r.name, r.email) for r in plans.validate_requests(spark, data_dir).collect()}
    assert valid == {s: bf.request_fields(b) for s, b in requests.items()}


def test_store_skips_a_retried_batch_and_keeps_the_mark(spark, requests, tmp_path):
    store = SignupStore(spark, str(tmp_path / "store"))
    store.create(spark.createDataFrame([(1, "Root", "root@x.io")], "id long, name string, email string"))
    store.create(spark.createDataFrame([(9, "Other", "o@x.io")], "id long, name string, email string"))
    first = requests.filter(F.col("seq") <= 3)
    assert store.apply(first, 0) is True
    assert store.apply(first, 0) is False
    assert store.high_water_mark() == 4  # seq 3 used up id 4
    assert store.apply(requests.filter(F.col("seq") > 3), 1) is True
    one_load = ops.judge_requests(requests, spark.createDataFrame([(1, "Root", "root@x.io")], "id long, name string, email string"))
    expected = sorted(tuple(r) for r in ops.users_after_load(
        spark.createDataFrame([(1, "Root", "root@x.io")], "id long, name string, email string"), one_load.accepted).collect())
    assert sorted(tuple(r) for r in store.users().collect()) == expected
    assert store.rejects().count() == one_load.rejected.count()


def counted(df):
    """The same rows, and an accumulator of how many were read."""
    read = df.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema), read


def test_creating_a_store_reads_the_stored_users_once(spark, tmp_path):
    users = spark.createDataFrame([(4, "Ann", "ann@x.io"), (9, "Bo", None), (2, None, "")], "id long, name string, email string")
    store = SignupStore(spark, str(tmp_path / "store"))
    users, read = counted(users)
    store.create(users)
    assert read.value == 3
    assert store.high_water_mark() == 9
    assert sorted(r.id for r in store.users().collect()) == [2, 4, 9]


@pytest.mark.parametrize("rows, mark, expected", [(None, None, 0), ([], None, 0), ([(None, "Ann", "ann@x.io")], None, 0), ([(4, "Ann", "ann@x.io")], 7, 7)])
def test_the_first_mark_of_odd_stores(spark, tmp_path, rows, mark, expected):
    store = SignupStore(spark, str(tmp_path / "store"))
    store.create(rows if rows is None else spark.createDataFrame(rows, "id long, name string, email string"), high_water_mark=mark)
    assert store.high_water_mark() == expected
    assert store.users().count() == len(rows or [])


@pytest.mark.parametrize("sent_again", [0, 3])
def test_later_batches_are_read_once_and_leave_out_judged_requests(spark, requests, tmp_path, sent_again):
    store = SignupStore(spark, str(tmp_path / "store"))
    store.create()
    store.apply(requests.filter(F.col("seq") <= 5), 0)
    rest = requests.filter(F.col("seq") > 5 - sent_again)
    batch, read = counted(rest)
    store.apply(batch, 1)
    assert read.value == rest.count()
    store.apply(requests.filter("false"), 2)
    store.apply(requests, 3)
    one_load = ops.judge_requests(requests, spark.createDataFrame([], "id long, name string, email string"))
    assert sorted(map(tuple, store.users().collect())) == sorted(tuple(r)[1:] for r in one_load.accepted.collect())
    assert sorted(r.seq for r in store.rejects().collect()) == sorted(r.seq for r in one_load.rejected.collect())
    assert store.high_water_mark() == one_load.high_water_mark
