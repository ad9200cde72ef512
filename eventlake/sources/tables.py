"""Parquet tables with declared schemas, read in batch or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventlake.schemas import TABLE_SCHEMAS, USERS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read a table with its declared schema; nothing is inferred."""
    schema = schema or TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def _as_glob(path: str) -> str:
    # A file stream source treats a plain path as its base folder, which fails
    # when a table is a single Parquet file; a glob is listed instead, and
    # works for a table folder as well.
    if any(ch in path for ch in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a Parquet table or folder as a stream with a fixed schema.

    New files dropped into a folder are picked up by later micro-batches, in
    the order they appear.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(_as_glob(path))


def read_users_jdbc(
    spark: SparkSession,
    url: str,
    table: str = "users",
    num_partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """Read the users table over JDBC, split into ``num_partitions`` id ranges.

    The id bounds come from one ``min``/``max`` query pushed to the database;
    each task then reads one id range, so the table is never pulled through a
    single connection.
    """
    props = dict(properties or {})
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) b", properties=props
    ).first()
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        return spark.createDataFrame([], USERS)
    df = spark.read.jdbc(
        url,
        table,
        column="id",
        lowerBound=int(lo),
        upperBound=int(hi) + 1,
        numPartitions=max(1, int(num_partitions)),
        properties=props,
    )
    return df.select(*(df[f.name].cast(f.dataType).alias(f.name) for f in USERS.fields))


def read_users(spark: SparkSession, data_dir: str, name: str = "user_accounts") -> DataFrame:
    """All stored users: ``id, name, email``, unchanged, no filter or order."""
    return read_table(spark, data_dir, name, USERS).select("id", "name", "email")
