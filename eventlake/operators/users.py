"""Bulk sign-up: validation, serial ids, unique emails, rejects.

The rules of a relational users table (``id SERIAL PRIMARY KEY``, ``email
UNIQUE NOT NULL``) re-expressed as set operations over a batch of requests:

* requests repeated with the same ``seq`` count once;
* a valid request takes the next serial id in ``seq`` order, even when it is
  then refused for a duplicate email (as a sequence is consumed by a failed
  insert);
* the first valid request for an email wins, unless the email is stored.

Every step is a partial aggregate, a join or a bounded ranking, so a hot email
(one client re-posting thousands of times) collapses map-side before any
shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.requests import request_fields
from eventlake.operators.ranking import number_rows

INVALID = "invalid"
DUPLICATE_EMAIL = "duplicate_email"


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per ``seq`` (rows sharing a seq are copies)."""
    return requests.select("seq", "body").distinct()


def validate_requests(requests: DataFrame) -> DataFrame:
    """``seq, body, valid, name, email`` per distinct request."""
    valid, name, email = request_fields(F.col("body"))
    return distinct_requests(requests).select("seq", "body", valid.alias("valid"), name.alias("name"), email.alias("email"))


def high_water_mark(users: DataFrame) -> int:
    """The largest stored id, 0 for an empty table."""
    top = users.agg(F.max("id")).first()[0]
    return int(top) if top is not None else 0


def assign_serial_ids(validated: DataFrame, after: int) -> DataFrame:
    """Valid requests with consecutive ids from ``after + 1`` in ``seq`` order."""
    valid = validated.filter(F.col("valid"))
    return number_rows(valid, "seq", after + 1, "id")


def first_requests(with_ids: DataFrame, users: DataFrame) -> DataFrame:
    """The requests that win their email: the smallest ``seq`` per email, when
    no stored user has the email. Comparison is exact."""
    first = with_ids.groupBy("email").agg(F.min("seq").alias("seq"))
    # The batch is small beside the stored users, so Spark can send it to them.
    taken = users.select("email").join(first.select("email"), "email", "left_semi")
    fresh = first.join(taken, "email", "left_anti")
    return with_ids.join(fresh.select("seq"), "seq", "left_semi")


@dataclass
class SignupOutcome:
    accepted: DataFrame  # seq, id, name, email
    rejected: DataFrame  # seq, reason, body, name, email, id
    with_ids: DataFrame  # valid requests, refused duplicates included
    after: int  # the high-water mark before the batch
    cached: list[DataFrame] = field(default_factory=list)

    @cached_property
    def high_water_mark(self) -> int:
        """The largest id used, including ids of refused duplicates."""
        return max(self.after, self.with_ids.agg(F.max("id")).first()[0] or self.after)

    def release(self) -> None:
        """Drop the cached intermediate results once the outcome has been written."""
        for df in self.cached:
            df.unpersist()


def judge_requests(
    requests: DataFrame, users: DataFrame, after: int | None = None, judged: Callable[[int, int], DataFrame] | None = None
) -> SignupOutcome:
    """Judge a batch of requests against the stored users.

    ``after`` is the stored id high-water mark; by default the largest stored id.
    ``judged`` gives the ``seq`` of the requests between two bounds that earlier
    batches judged; these are left out.
    """
    if after is None:
        after = high_water_mark(users)
    validated = validate_requests(requests).persist()
    cached = [validated]
    if judged is not None:
        # The cached batch gives the bounds, so that its source is read once.
        first, last = validated.agg(F.min("seq"), F.max("seq")).first()
        seen = None if first is None else judged(first, last)
        if seen is not None and seen.count():
            validated = validated.join(seen, "seq", "left_anti").persist()
            cached.append(validated)
    with_ids = assign_serial_ids(validated, after).persist()
    accepted = first_requests(with_ids, users).select("seq", "id", "name", "email")
    duplicates = with_ids.join(accepted.select("seq"), "seq", "left_anti").select(
        "seq", F.lit(DUPLICATE_EMAIL).alias("reason"), "body", "name", "email", "id"
    )
    invalid = validated.filter(~F.col("valid")).select(
        "seq",
        F.lit(INVALID).alias("reason"),
        "body",
        F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("string").alias("email"),
        F.lit(None).cast("long").alias("id"),
    )
    return SignupOutcome(accepted, invalid.unionByName(duplicates), with_ids, after, [*cached, with_ids])


def users_after_load(users: DataFrame, accepted: DataFrame) -> DataFrame:
    """The users table after a load: stored rows unchanged plus accepted requests."""
    return users.select("id", "name", "email").unionByName(accepted.select("id", "name", "email"))
