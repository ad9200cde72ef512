"""Repair of lakes that were filled by reading framed events as bare records.

The header of a framed record then passes for its first fields, which gives
rows whose texts are all empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake import storage
from eventlake.operators.decode import DEFAULT_SUBJECT, decode_framed_events
from eventlake.schemas import LAKE_COLUMNS
from eventlake.sources.lake import Lake
from eventlake.sources.registry import Registry

PAYLOAD = ["id", "name", "email", "event_time", "source"]


def judge_lake_rows(rows: DataFrame, envelopes: DataFrame, registry: Registry, subject: str = DEFAULT_SUBJECT) -> DataFrame:
    """Lake rows as their topic records have them, and ``blank`` for those that can't be repaired.

    A row whose record is a framed event takes that event's values. Other rows
    are blank if all their texts are empty; the rest are bare records and stay
    as they are, with source ``unknown`` if they have none. Archive copies of a
    record don't multiply rows.
    """
    if "source" not in rows.columns:
        rows = rows.withColumn("source", F.lit(None).cast("string"))
    events = decode_framed_events(envelopes, registry, subject=subject, keep=["partition", "offset"]).filter("error IS NULL")
    record = F.struct("id", "name", "email", F.col("created_at").alias("event_time"), "source").alias("record")
    judged = rows.join(events.select("partition", "offset", record).distinct(), ["partition", "offset"], "left")
    framed = F.col("record").isNotNull()
    blank = ~framed & (F.col("name") == "") & (F.col("email") == "") & (F.col("event_time") == "")
    own = judged.withColumns({"source": F.coalesce("source", F.lit("unknown")), "blank": F.coalesce(blank, F.lit(False))})
    repaired = {c: F.when(framed, F.col("record")[c]).otherwise(F.col(c)) for c in PAYLOAD}
    return own.withColumns(repaired).select(*LAKE_COLUMNS, "blank")


def repair_lake(lake: Lake, envelopes: DataFrame, registry: Registry, subject: str = DEFAULT_SUBJECT) -> None:
    """Repair all rows of the lake in one step, and put the blank ones into its quarantine.

    An interrupted repair changes nothing; a repeated one gives the same rows.
    """
    files = lake.files()
    if not files:
        return
    judged = judge_lake_rows(lake.rows(files), envelopes, registry, subject)
    path = storage.run_folder(lake.spark, "repaired-rows")
    judged.write.parquet(path)
    judged = lake.spark.read.parquet(path)
    lake.replace(files, judged.filter("NOT blank").drop("blank"), judged.filter("blank").drop("blank"))
