"""Durable state of sign-up loads: users, rejects, published events and the id mark.

Parquet has no multi-table transaction, so every load writes its outcome under
its own batch id and commits it last::

    <root>/users/batch=<n>/     accepted users of batch n (batch=-1: initial rows)
    <root>/rejects/batch=<n>/   refused requests with a reason
    <root>/events/batch=<n>/    user-created events published for batch n
    <root>/commits/batch=<n>/   one row: the id high-water mark after batch n

A batch without a commit row never happened: it is judged again from scratch
when retried, and its partial files are overwritten. A committed batch is
recognised and skipped, so re-running it changes nothing. Each batch is judged
only against committed batches, and the high-water mark includes ids used up
by refused duplicates, so ids are never reused. One writer at a time.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventlake import storage
from eventlake.operators.events import build_user_created, encode_framed_events, topic_partition
from eventlake.operators.users import judge_requests
from eventlake.sources.registry import AvroRecord
from eventlake.sources.topics import publish_events

INITIAL_BATCH = -1
USER_COLUMNS = "id long, name string, email string, seq long"
REJECT_COLUMNS = "seq long, reason string, body string, name string, email string, id long"


class SignupStore:
    def __init__(self, spark: SparkSession, root: str, event_record: AvroRecord | None = None,
                 event_schema_id: int = 1, topic: str = "user-events",
                 event_format: str = "parquet", event_options: dict | None = None):
        """Events go to the store's own folder, or to the topic with ``event_format="kafka"`` and its options."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.event_record = event_record
        self.event_schema_id = event_schema_id
        self.topic = topic
        self.event_format = event_format
        self.event_options = event_options

    def _path(self, part: str, batch: int | None = None) -> str:
        base = f"{self.root}/{part}"
        return base if batch is None else f"{base}/batch={batch}"

    def committed(self, batch: int) -> bool:
        return storage.exists(self.spark, f"{self._path('commits', batch)}/_SUCCESS")

    def create(self, initial: DataFrame | None = None, high_water_mark: int | None = None) -> None:
        """Create the users table if absent; an existing table keeps its rows.

        New ids follow ``high_water_mark``, by default the largest stored id.
        """
        if self.committed(INITIAL_BATCH):
            return
        rows = initial.select("id", "name", "email") if initial is not None else self.spark.createDataFrame(
            [], "id bigint, name string, email string"
        )
        rows = rows.withColumn("seq", F.lit(None).cast("long"))
        # The largest id is noted while the rows are written, so that they are read once.
        written = Observation()
        rows.observe(written, F.max("id").alias("id")).write.mode("overwrite").parquet(self._path("users", INITIAL_BATCH))
        mark = high_water_mark if high_water_mark is not None else written.get["id"]
        self._commit(INITIAL_BATCH, int(mark) if mark is not None else 0)

    def _commit(self, batch: int, mark: int) -> None:
        row = self.spark.range(1, numPartitions=1).select(F.lit(int(mark)).cast("long").alias("high_water_mark"))
        row.write.mode("overwrite").parquet(self._path("commits", batch))

    def _read(self, part: str, columns: str) -> DataFrame:
        # With a declared schema no file is opened before the rows are needed.
        return self.spark.read.schema(f"{columns}, batch int").parquet(self._path(part))

    def _commits(self) -> DataFrame:
        return self._read("commits", "high_water_mark long")

    def committed_batches(self, before: int | None = None) -> DataFrame:
        """The ids of committed batches (one small row each), optionally only those before ``before``."""
        commits = self._commits()
        if before is not None:
            commits = commits.filter(F.col("batch") < before)
        return commits.select("batch").distinct()

    def high_water_mark(self) -> int:
        return int(self._commits().agg(F.max("high_water_mark")).first()[0] or 0)

    def _users_rows(self, batches: DataFrame) -> DataFrame:
        return self._read("users", USER_COLUMNS).join(batches, "batch", "left_semi")

    def users(self) -> DataFrame:
        """The users table: every committed batch's accepted rows."""
        return self._users_rows(self.committed_batches()).select("id", "name", "email")

    def event_stream(self) -> DataFrame:
        """The events in the store's own folder, as a stream of topic records.

        Ids are never reused, so they serve as offsets. Start the stream once
        the batches to read are applied.
        """
        columns = "key binary, value binary, id long, created_at string, partition int, topic string"
        events = self.spark.readStream.schema(columns).parquet(f"{self._path('events')}/*")
        return events.select(
            "key", "value", "topic", "partition", F.col("id").alias("offset"),
            F.col("created_at").cast("timestamp").alias("timestamp"), F.lit(0).alias("timestamp_type"),
        )

    def rejects(self) -> DataFrame:
        batches = self.committed_batches()
        path = self._path("rejects")
        if not storage.exists(self.spark, path):
            return self.spark.createDataFrame([], REJECT_COLUMNS)
        return self._read("rejects", REJECT_COLUMNS).join(batches, "batch", "left_semi").drop("batch")

    def _judged(self, batches: DataFrame, first: int, last: int) -> DataFrame:
        """The ``seq`` of the requests from ``first`` to ``last`` that these batches judged.

        The log is shipped at least once, so requests can come again.
        """
        in_range = F.col("seq").between(first, last)
        seen = self._users_rows(batches).filter(in_range).select("seq")
        if storage.exists(self.spark, self._path("rejects")):
            old = self._read("rejects", REJECT_COLUMNS).filter(in_range)
            seen = seen.unionByName(old.join(batches, "batch", "left_semi").select("seq"))
        return seen

    def apply(self, requests: DataFrame, batch: int) -> bool:
        """Judge and store one batch of requests; False when it was already applied."""
        if batch <= INITIAL_BATCH:
            raise ValueError("batch ids start at 0")
        if self.committed(batch):
            return False
        earlier = self.committed_batches(before=batch)
        users = self._users_rows(earlier)
        requests = requests.select("seq", "body")
        mark, last = self._commits().filter(F.col("batch") < batch).agg(F.max("high_water_mark"), F.max("batch")).first()
        judged_before = last is not None and last > INITIAL_BATCH
        outcome = judge_requests(
            requests, users.select("id", "name", "email"), after=mark or 0,
            judged=partial(self._judged, earlier) if judged_before else None,
        )
        # This fills the cache, so that Spark knows how small the batch is when it plans the joins.
        mark = outcome.high_water_mark
        accepted = outcome.accepted.persist()
        try:
            accepted.select("id", "name", "email", "seq").write.mode("overwrite").parquet(self._path("users", batch))
            outcome.rejected.write.mode("overwrite").parquet(self._path("rejects", batch))
            if self.event_record is not None:
                events = build_user_created(accepted)
                framed = encode_framed_events(events, self.event_record, self.event_schema_id, keep=["id", "created_at"])
                framed = framed.withColumn("partition", topic_partition(F.col("key")))
                publish_events(framed, self._path("events", batch), self.topic, self.event_format,
                               self.event_options, mode="overwrite")
            self._commit(batch, mark)
        finally:
            accepted.unpersist()
            outcome.release()
        return True
