"""Consecutive numbering of rows by a unique key, without a single-task window.

A global ``row_number()`` sorts every row in one task. Here the rows are cut
into buckets of about equal size at quantiles of the key; each bucket is
counted (a partial aggregate), a running total over the small bucket table
gives each bucket's first number, and rows are ranked within their bucket.
Quantiles follow the keys, so clustered keys and outliers fill no bucket.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows that one task sorts without effort.
BUCKET_ROWS = 250_000


def number_rows(df: DataFrame, key: str, start: int, out: str = "id", buckets: int | None = None) -> DataFrame:
    """Add ``out``: ``start``, ``start+1``, ... in ascending order of the unique column ``key``.

    By default there are as many buckets as the rows need, which are counted
    first; rows that fit into one are ranked at once.
    """
    buckets = buckets or -(-df.count() // BUCKET_ROWS)
    if buckets <= 1:
        whole = Window.partitionBy(F.lit(0)).orderBy(key)
        return df.withColumn(out, (F.lit(start - 1) + F.row_number().over(whole)).cast("long"))
    keyed = add_buckets(df, key, buckets)
    counts = keyed.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__n"))
    running = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    firsts = counts.select("__bucket", (F.sum("__n").over(running) - F.col("__n")).alias("__before"))
    within = Window.partitionBy("__bucket").orderBy(key)
    ranked = keyed.withColumn("__rank", F.row_number().over(within))
    return (
        ranked.join(F.broadcast(firsts), "__bucket")  # one row per bucket
        .withColumn(out, (F.lit(start) + F.col("__before") + F.col("__rank") - 1).cast("long"))
        .drop("__bucket", "__rank", "__before")
    )


def add_buckets(df: DataFrame, key: str, buckets: int) -> DataFrame:
    """Add ``__bucket``, which grows with ``key`` and holds at most about twice its share of the rows."""
    value = df.withColumn("__key", F.col(key).cast("double"))
    cuts = value.approxQuantile("__key", [k / buckets for k in range(buckets)], 1 / (4 * buckets))
    splits = [float("-inf"), *sorted(set(cuts)), float("inf")]
    if len(splits) == 2:
        return value.drop("__key").withColumn("__bucket", F.lit(0.0))
    return Bucketizer(splits=splits, inputCol="__key", outputCol="__bucket").transform(value).drop("__key")
