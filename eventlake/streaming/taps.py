"""Debug taps and running several queries off one source."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def show_rows(num_rows: int = 20) -> Callable[[DataFrame, int], None]:
    """A batch function that prints the first rows of each batch."""

    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"Batch {batch_id}")
        batch.show(num_rows, truncate=False)

    return show


def start_tap(
    df: DataFrame,
    name: str,
    num_rows: int = 20,
    fmt: str = "console",
    checkpoint: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Show the first ``num_rows`` rows of each micro-batch, untruncated; only these reach the driver.

    ``fmt="memory"`` keeps the rows in an in-memory table named ``name``
    instead, for tests; ``"noop"`` runs the tap without output.
    """
    writer = df.writeStream.outputMode("append").queryName(name)
    writer = writer.foreachBatch(show_rows(num_rows)) if fmt == "console" else writer.format(fmt)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def await_any(spark: SparkSession, queries: Sequence[StreamingQuery], drain: bool = False, poll_seconds: float = 1.0) -> None:
    """Block until a query stops, then stop the others.

    A failed query stops everything and its error is raised. With
    ``drain=True`` (queries started with ``availableNow``) a query that stops
    normally has just finished its input, so the wait goes on until every
    query has finished. Only these queries are judged: a failure of an earlier,
    unrelated query in the session does not end the wait.
    """
    pending = list(queries)
    try:
        while pending:
            stopped = [q for q in pending if not q.isActive]
            for q in stopped:
                error = q.exception()
                if error is not None:
                    raise RuntimeError(f"streaming query {q.name or q.id} failed: {error}")
            pending = [q for q in pending if q.isActive]
            if (stopped and not drain) or not pending:
                break
            try:
                spark.streams.awaitAnyTermination(poll_seconds)
            except Exception:
                # The manager reports any query's failure, including other
                # jobs' queries; our own are checked one by one above.
                pass
            spark.streams.resetTerminated()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
