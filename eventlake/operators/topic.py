"""Topic audits: archive de-duplication, decode outcomes, delivery and reconciliation.

Topic records are identified by ``(topic, partition, offset)``; an archive may
hold a record more than once, while a producer retry is a new record at a new
offset. Aggregations here are partial (map-side) before any shuffle, so the hot
monitoring key - a tenth of all records - collapses to one row per task before
it moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELIVERED = "delivered"
MISSING = "missing"
NO_EVENT = "no_event"
UNKNOWN_USER = "unknown_user"
MISMATCH = "mismatch"


def dedupe_topic_records(envelopes: DataFrame) -> DataFrame:
    """One row per record. Rows sharing ``(topic, partition, offset)`` are identical,
    so grouping by every column keeps exactly one of them, and the grouping is a
    plain hash aggregate with a map-side pre-aggregation."""
    return envelopes.distinct()


def frame_error_report(decoded: DataFrame) -> DataFrame:
    """Records per decode outcome (``ok`` or the error label) and schema id."""
    outcome = F.coalesce(F.col("error"), F.lit("ok"))
    return decoded.groupBy(outcome.alias("outcome"), F.col("schema_id")).agg(F.count(F.lit(1)).alias("records"))


def _events(decoded: DataFrame) -> DataFrame:
    """Decoded records that decode, one row per record (archive copies removed)."""
    return (
        decoded.filter(F.col("error").isNull())
        .select("id", "name", "email", "partition", "offset", "timestamp")
        .distinct()
    )


def delivery_report(users: DataFrame, decoded: DataFrame) -> DataFrame:
    """For each stored user: whether a matching event (same id and exact email)
    reached the topic, where the earliest one landed, and how many records match."""
    per_user = (
        _events(decoded)
        .groupBy("id", "email")
        .agg(
            F.min(F.struct("timestamp", "partition", "offset")).alias("first"),
            F.count(F.lit(1)).alias("copies"),
        )
    )
    joined = users.select("id", "email").join(per_user, ["id", "email"], "left")
    found = F.col("first").isNotNull()
    return joined.select(
        "id",
        "email",
        F.when(found, F.lit(DELIVERED)).otherwise(F.lit(MISSING)).alias("status"),
        F.col("first.partition").alias("partition"),
        F.col("first.offset").alias("offset"),
        F.coalesce(F.col("copies"), F.lit(0)).cast("long").alias("copies"),
    )


def reconcile_users_events(users: DataFrame, decoded: DataFrame) -> DataFrame:
    """Ids with an issue: ``no_event`` (stored, never published), ``unknown_user``
    (published, not stored), ``mismatch`` (an event's name or email differs
    from the stored row); ``records`` counts that id's distinct records."""
    variants = _events(decoded).groupBy("id", "name", "email").agg(F.count(F.lit(1)).alias("n"))
    stored = users.select("id", F.col("name").alias("u_name"), F.col("email").alias("u_email"), F.lit(True).alias("stored"))
    joined = variants.join(stored, "id", "full_outer")
    differs = F.col("stored") & F.col("n").isNotNull() & (
        (F.col("name") != F.col("u_name")) | (F.col("email") != F.col("u_email"))
    )
    per_id = joined.groupBy("id").agg(
        F.max(F.coalesce(F.col("stored"), F.lit(False))).alias("stored"),
        F.sum(F.coalesce(F.col("n"), F.lit(0))).alias("records"),
        F.max(F.coalesce(differs, F.lit(False))).alias("differs"),
    )
    issue = (
        F.when(F.col("stored") & (F.col("records") == 0), F.lit(NO_EVENT))
        .when(~F.col("stored"), F.lit(UNKNOWN_USER))
        .when(F.col("differs"), F.lit(MISMATCH))
    )
    return per_id.select("id", issue.alias("issue"), F.col("records").cast("long").alias("records")).filter(
        F.col("issue").isNotNull()
    )


def users_without_events(users: DataFrame, decoded: DataFrame) -> DataFrame:
    """Stored users no decodable event carries the id of."""
    ids = decoded.filter(F.col("error").isNull()).select("id").distinct()
    return users.join(ids, "id", "left_anti")


def first_events(decoded: DataFrame) -> DataFrame:
    """``id, name, email`` as each id's first event has them; needs ``timestamp, topic, partition, offset``."""
    order = F.struct("timestamp", "topic", "partition", "offset", "name", "email")
    first = decoded.filter(F.col("error").isNull()).groupBy("id").agg(F.min(order).alias("first"))
    return first.select("id", "first.name", "first.email")


def restored_users(first: DataFrame) -> DataFrame:
    """The users that first events describe; of several ids with one email, the smallest had it."""
    owner = first.groupBy("email").agg(F.min(F.struct("id", "name")).alias("owner"))
    return owner.select("owner.id", "owner.name", "email")


# YYYY-MM-DDTHH:MM:SS, an optional fraction of six digits, and the UTC zone.
EVENT_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{6})?(\+00:00|Z)\z"


def daily_signups(lake: DataFrame) -> DataFrame:
    """``day, new_users, total_users``: users by the UTC day of their earliest readable ``event_time``.

    Users without one are counted in a row whose ``day`` and ``total_users`` are null.
    """
    text = F.col("event_time")
    readable = text.rlike(EVENT_TIME) & ~text.startswith("0000")
    day = F.when(readable, F.substring(text, 1, 10).try_cast("date"))
    per_day = lake.groupBy("id").agg(F.min(day).alias("day")).groupBy("day").agg(F.count("*").alias("new_users"))
    known = F.when(F.col("day").isNotNull(), F.col("new_users"))
    so_far = F.sum(known).over(Window.orderBy("day"))  # one row per day
    return per_day.select("day", "new_users", F.when(F.col("day").isNotNull(), so_far).alias("total_users"))
