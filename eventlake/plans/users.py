"""Sign-up jobs over the stored users table and the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake import storage
from eventlake.operators import accounts, decode, topic
from eventlake.operators import users as ops
from eventlake.schemas import REQUESTS as REQUEST_COLUMNS
from eventlake.sources.registry import Registry, read_registry
from eventlake.sources.signup_store import SignupStore
from eventlake.sources.tables import read_table, read_users, stream_table, table_path
from eventlake.streaming import bursts
from eventlake.streaming.ingest import drain, ingest_events

USERS = "user_accounts"
REQUESTS = "registration_requests"
AVRO_TOPIC = "avro_envelopes"


def list_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored user: id, name, email; no filter, order or limit."""
    return read_users(spark, data_dir, USERS)


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct request with its validity and decoded name and email."""
    return ops.validate_requests(read_table(spark, data_dir, REQUESTS)).select("seq", "valid", "name", "email")


def _judged(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ops.SignupOutcome]:
    users = read_users(spark, data_dir, USERS)
    return users, ops.judge_requests(read_table(spark, data_dir, REQUESTS), users)


def assign_serial_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serial ids of the valid requests, continuing from the largest stored id."""
    users = read_users(spark, data_dir, USERS)
    validated = ops.validate_requests(read_table(spark, data_dir, REQUESTS))
    return ops.assign_serial_ids(validated, ops.high_water_mark(users)).select("seq", "id")


def enforce_unique_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid requests that win their email against stored users and earlier requests."""
    users = read_users(spark, data_dir, USERS)
    validated = ops.validate_requests(read_table(spark, data_dir, REQUESTS)).filter(F.col("valid"))
    return ops.first_requests(validated, users).select("seq", "name", "email")


def rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each refused request with its reason; duplicates keep the id they used up."""
    _, outcome = _judged(spark, data_dir)
    path = storage.run_folder(spark, "rejected_requests")
    outcome.rejected.select("seq", "reason", "body", "name", "email", "id").write.parquet(path)
    outcome.release()
    return spark.read.parquet(path)


def register_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole request log as one batch into a sign-up store and return its users table.

    The store is created from the stored users (kept as they are), then the
    batch appends accepted users, writes refused requests with their reason,
    records the id high-water mark (ids used up by duplicates included) and
    publishes one framed user-created event per accepted user to its outbox.
    """
    registry = read_registry(spark, data_dir)
    store = SignupStore(spark, storage.run_folder(spark, "register_users"), event_record=registry.schemas[1])
    store.create(read_users(spark, data_dir, USERS))
    store.apply(read_table(spark, data_dir, REQUESTS), 0)
    return store.users()


def load_into_lake(store: SignupStore, requests: DataFrame, batch: int, lake: str, checkpoint: str, registry: Registry) -> None:
    """Apply one batch of requests, then stream the events it published into the lake.

    Repeating a batch changes neither the users nor the lake.
    """
    store.apply(requests, batch)
    events = store.event_stream()
    drain(ingest_events(store.spark, events, lake, checkpoint, registry=registry, trigger={"availableNow": True}))


def signup_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole request log, publish an event for each new user, and return the lake that they are streamed into."""
    registry = read_registry(spark, data_dir)
    run = storage.run_folder(spark, "signup_to_lake")
    store = SignupStore(spark, f"{run}/store", event_record=registry.schemas[1])
    store.create(read_users(spark, data_dir, USERS))
    load_into_lake(store, read_table(spark, data_dir, REQUESTS), 0, f"{run}/lake", f"{run}/checkpoint", registry)
    return spark.read.parquet(f"{run}/lake")


def restore_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a lost users table from the topic's events, in a sign-up store that takes later loads.

    The store's ids go on after the largest one of any event, restored or not.
    """
    decoded = decode.decode_framed_events(
        read_table(spark, data_dir, AVRO_TOPIC), read_registry(spark, data_dir), keep=["timestamp", "topic", "partition", "offset"]
    )
    run = storage.run_folder(spark, "restore_users")
    topic.first_events(decoded).write.parquet(f"{run}/first_events")
    first = spark.read.parquet(f"{run}/first_events")
    store = SignupStore(spark, f"{run}/store")
    store.create(topic.restored_users(first), high_water_mark=first.agg(F.max("id")).first()[0])
    return store.users()


def similar_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of stored users whose emails differ by case or one character."""
    return accounts.similar_accounts(read_users(spark, data_dir, USERS))


def signup_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the request log's valid requests, and return the bursts among them."""
    run = storage.run_folder(spark, "signup_bursts")
    requests = stream_table(spark, table_path(data_dir, REQUESTS), REQUEST_COLUMNS)
    drain(bursts.keep_valid_requests(requests, f"{run}/valid", f"{run}/checkpoint", {"availableNow": True}))
    return bursts.signup_bursts(bursts.read_valid_requests(spark, f"{run}/valid"))
