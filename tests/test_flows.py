"""Jobs that go from sign-up requests to the lake, and from the topic back to users."""

from eventlake.operators.topic import first_events, restored_users
from eventlake.plans import users as plans
from eventlake.sources.registry import read_registry
from eventlake.sources.signup_store import SignupStore
from eventlake.sources.tables import read_table, read_users

# Made-up events: id, name, email, error, timestamp, topic, partition, offset.
EVENTS = [
    (1, "Ann", "a@x", None, 5, "t", 0, 7),
    (1, "Anna", "a@x", None, 5, "t", 0, 8),
    (1, "Later", "b@x", None, 6, "t", 0, 1),
    (2, "Bob", "a@x", None, 1, "t", 1, 1),
    (3, "Cat", "A@x", None, 2, "t", 1, 2),
    (3, "Cat", "A@x", None, 2, "t", 1, 2),
    (4, "", "", None, 3, "t", 2, 1),
    (None, None, None, "truncated", 0, "t", 2, 2),
]


def test_first_event_and_smallest_id_decide(spark):
    decoded = spark.createDataFrame(
        EVENTS, "id long, name string, email string, error string, timestamp int, topic string, partition int, offset long"
    )
    got = sorted(tuple(r) for r in restored_users(first_events(decoded)).collect())
    assert got == [(1, "Ann", "a@x"), (3, "Cat", "A@x"), (4, "", "")]


def test_restored_ids_and_emails_are_unique(spark, data_dir):
    restored = plans.restore_users(spark, data_dir)
    rows = restored.collect()
    assert rows and len({r.id for r in rows}) == len({r.email for r in rows}) == len(rows)


def test_new_users_reach_the_lake_once(spark, data_dir, tmp_path):
    stored = {r.id for r in read_users(spark, data_dir).collect()}
    users = {tuple(r) for r in plans.register_users(spark, data_dir).collect() if r.id not in stored}

    registry = read_registry(spark, data_dir)
    store = SignupStore(spark, str(tmp_path / "store"), event_record=registry.schemas[1])
    store.create(read_users(spark, data_dir))
    lake = str(tmp_path / "lake")
    for _ in range(2):
        plans.load_into_lake(
            store, read_table(spark, data_dir, "registration_requests"), 0, lake, str(tmp_path / "checkpoint"), registry
        )
    rows = spark.read.parquet(lake).collect()
    assert sorted((r.id, r.name, r.email) for r in rows) == sorted(users)
    assert {r.source for r in rows} == {"unknown"}
    assert len({(r.partition, r.offset) for r in rows}) == len(rows)


def test_mark_of_a_restored_store(spark, tmp_path):
    store = SignupStore(spark, str(tmp_path))
    store.create(spark.createDataFrame([(3, "Cat", "c@x")], "id long, name string, email string"), high_water_mark=9)
    store.apply(spark.createDataFrame([(1, '{"name": "Dan", "email": "d@x"}')], "seq long, body string"), 0)
    assert {r.id for r in store.users().collect()} == {3, 10}
