"""Shared working folders for lakes, checkpoints and load state.

Jobs that persist state (stream checkpoints, lake folders, sign-up outcomes)
put it under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``.
That folder must be visible to every executor (HDFS, S3, a shared mount).
When it is unset, a folder in the warehouse, which executors share too, is used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WAREHOUSE_CONF = "spark.sql.warehouse.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    return root or f"{spark.conf.get(WAREHOUSE_CONF).rstrip('/')}/checkpoints"


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path for one run of a job (not created here)."""
    root = shared_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on the file system where Spark would write it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path))
