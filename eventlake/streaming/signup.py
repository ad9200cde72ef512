"""Sign-up load over the request log read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eventlake.sources.signup_store import SignupStore


def start_signup_stream(
    requests: DataFrame,
    store: SignupStore,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Judge each micro-batch against the users and ids stored by earlier batches.

    The stream's checkpoint records which input each batch id covers, and the
    store records each batch id's outcome once, so a batch replayed after a
    failure is recognised and skipped. Requests must arrive in ``seq`` order.
    """
    if not checkpoint:
        raise ValueError("a checkpoint location is required for the request stream")

    def apply(batch: DataFrame, batch_id: int) -> None:
        store.apply(batch, int(batch_id))

    writer = requests.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
