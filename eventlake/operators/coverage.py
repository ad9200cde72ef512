"""Which offsets of a topic an archive holds, found in parallel within each partition.

A topic has few partitions, so sorting each one in a task of its own would not
scale. Offsets are cut into ranges instead. Runs are found within each range,
and only the ranges' edges are compared over a whole partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGE = 1 << 20
PARTITION = ["topic", "partition"]


def archive_coverage(envelopes: DataFrame, size: int = RANGE) -> DataFrame:
    """``topic, partition, first_offset, last_offset, missing_before``: one row per run of consecutive offsets.

    ``missing_before`` counts the offsets between a run and the one before it,
    null for a partition's first run. Repeated records count once. ``size`` is
    how many offsets one task looks at together.
    """
    place = [*PARTITION, "range"]
    by_offset = Window.partitionBy(*place).orderBy("offset")
    records = envelopes.select(*PARTITION, "offset", F.floor(F.col("offset") / size).alias("range"))
    # Offsets grow with their rank within a run, and faster between runs.
    runs = records.withColumn("run", F.col("offset") - F.dense_rank().over(by_offset)).groupBy(*place, "run").agg(
        F.min("offset").alias("first"), F.max("offset").alias("last")
    )
    edges = runs.groupBy(*place).agg(
        F.min("first").alias("range_first"), F.max("last").alias("range_last"), F.min("last").alias("first_end"),
        F.count("*").alias("n_runs"),
    )
    by_range = Window.partitionBy(*PARTITION).orderBy("range")  # one row for each range
    joined = F.coalesce(F.lead("range_first").over(by_range) == F.col("range_last") + 1, F.lit(False))
    edges = edges.withColumns({"before": F.lag("range_last").over(by_range), "joined": joined})
    # A run that goes on ends in the first later range that it doesn't fill up to the next one.
    end = F.when((F.col("n_runs") > 1) | ~F.col("joined"), F.col("first_end"))
    later = by_range.rowsBetween(1, Window.unboundedFollowing)
    edges = edges.withColumn("joined_end", F.first(end, ignorenulls=True).over(later))

    by_run = Window.partitionBy(*place).orderBy("first")
    whole = runs.join(edges, place).withColumn("before", F.coalesce(F.lag("last").over(by_run), "before"))
    goes_on = F.col("joined") & (F.col("last") == F.col("range_last"))
    missing = F.col("first") - F.col("before") - 1
    return whole.filter(missing.isNull() | (missing > 0)).select(
        *PARTITION, F.col("first").alias("first_offset"),
        F.when(goes_on, F.col("joined_end")).otherwise(F.col("last")).alias("last_offset"), missing.alias("missing_before"),
    )
