"""The event lake as a table whose files can be replaced while ingestion goes on.

A stream appends files to its sink folder and lists them in a log of its own,
which maintenance must not touch: the log is what keeps restarts from writing a
batch twice. So replacements are recorded beside it::

    <lake>/                     the stream's files and log
    <lake>/_rewritten/<run>/    files written by maintenance
    <lake>/_streams/<run>/      sink folders of streams that took over from a lost one
    <lake>/_versions/version=<n>/   one small file: what replaces what

A version counts once its only file is there, which appears in one step. What an
interrupted run leaves behind is never listed, so readers skip it and the run is
simply repeated. Replaced files stay on disk for readers that are still using
them; ``unused_files`` lists them for the folder's usual clean-up. One
maintenance job runs at a time; ingestion may run beside it.

File names pass through Spark's driver, as they do for every table; rows never do.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake import storage

# Files below half this size count as small.
TARGET_BYTES = 128 << 20

SINK, WRITTEN, REPLACED, QUARANTINED = "sink", "written", "replaced", "quarantined"
_ENTRY = "kind string, path string"


class Lake:
    """Reads and rewrites the lake in ``path``, a folder that a stream fills."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._versions = f"{self.path}/_versions"

    def _latest(self) -> tuple[int, dict[str, set[str]]]:
        """Number and entries of the latest version; 0 before the first."""
        entries: dict[str, set[str]] = {SINK: {self.path}, WRITTEN: set(), REPLACED: set(), QUARANTINED: set()}
        if not storage.exists(self.spark, self._versions):
            return 0, entries
        versions = self.spark.read.schema(f"{_ENTRY}, version int").parquet(self._versions)
        number = versions.agg(F.max("version")).first()[0] or 0
        if number:
            entries[SINK] = set()
            for row in versions.filter(F.col("version") == number).collect():
                entries[row["kind"]].add(row["path"])
        return number, entries

    def _commit(self, number: int, entries: dict[str, set[str]]) -> None:
        rows = [(kind, path) for kind, paths in entries.items() for path in sorted(paths)]
        table = self.spark.createDataFrame(rows, _ENTRY).coalesce(1)
        table.write.mode("overwrite").parquet(f"{self._versions}/version={number}")

    def _appended(self, entries: dict[str, set[str]]) -> list[str]:
        """Files that the stream has committed and nothing has replaced."""
        (sink,) = entries[SINK]
        if not storage.exists(self.spark, f"{sink}/_spark_metadata"):
            return []
        return sorted(_files(self.spark.read.schema("partition int").parquet(sink)) - entries[REPLACED])

    def sink(self) -> str:
        """The folder that ingestion appends to."""
        return next(iter(self._latest()[1][SINK]))

    def files(self) -> list[str]:
        """The data files that hold the lake's rows."""
        _, entries = self._latest()
        return sorted(entries[WRITTEN]) + self._appended(entries)

    def unused_files(self) -> list[str]:
        """The stream's files that readers no longer need."""
        return sorted(self._latest()[1][REPLACED])

    def rows(self, files: Sequence[str] | None = None) -> DataFrame:
        """All rows of the lake, or those of some of its files; columns that older files lack are null."""
        _, entries = self._latest()
        (sink,) = entries[SINK]
        files = self.files() if files is None else files
        written = [f for f in files if f in entries[WRITTEN]]
        appended = [f for f in files if f not in entries[WRITTEN]]
        if not files:  # the stream's log may still know the columns
            return self.spark.read.parquet(sink)
        parts = [self.spark.read.parquet(*written)] if written else []
        if appended:
            parts.append(self.spark.read.option("basePath", sink).parquet(*appended))
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1], allowMissingColumns=True)

    def quarantined(self) -> DataFrame | None:
        """Rows that a repair took out of the lake, null without any."""
        files = self._latest()[1][QUARANTINED]
        return self.spark.read.parquet(*sorted(files)) if files else None

    def _write(self, rows: DataFrame) -> set[str]:
        folder = f"{self.path}/_rewritten/{uuid.uuid4().hex[:12]}"
        rows.write.parquet(folder)
        return _files(self.spark.read.schema(rows.schema).parquet(folder))

    def replace(self, files: Sequence[str], rows: DataFrame, quarantined: DataFrame | None = None) -> None:
        """Let ``rows`` take the place of all rows in ``files``, in one step; those in ``quarantined`` are put aside."""
        number, entries = self._latest()
        entries[REPLACED] |= set(files) - entries[WRITTEN]
        entries[WRITTEN] = entries[WRITTEN] - set(files) | self._write(rows)
        if quarantined is not None:
            entries[QUARANTINED] |= self._write(quarantined)
        self._commit(number + 1, entries)

    def compact(self, target_bytes: int = TARGET_BYTES) -> bool:
        """Rewrite small files into files of about ``target_bytes``; False if there is nothing to join.

        Large files are left alone, so the work follows what was ingested since
        the last time. Rows are neither changed nor counted anew.
        """
        files = self.files()
        if len(files) < 2:
            return False
        found = self.spark.read.format("binaryFile").load(files).select("path", "length").collect()
        sizes = {_plain(r["path"]): r["length"] for r in found}
        small = [f for f in files if sizes[_plain(f)] < target_bytes // 2]
        if len(small) < 2:
            return False
        n_files = -(-sum(sizes[_plain(f)] for f in small) // target_bytes)
        self.replace(small, self.rows(small).coalesce(n_files))
        return True

    def take_over(self, sink: str, key: Sequence[str]) -> None:
        """Let another stream's folder replace the lake's files; rows whose ``key`` it doesn't have are kept.

        Does nothing if ``sink`` is the lake's folder already.
        """
        number, entries = self._latest()
        if entries[SINK] == {sink}:
            return
        rows = self.rows()
        again = Lake(self.spark, sink).rows().select(*key).distinct()
        kept = self._write(rows.join(again, list(key), "left_anti").select(rows.columns))
        self._commit(number + 1, entries | {SINK: {sink}, WRITTEN: kept, REPLACED: set()})


def _files(table: DataFrame) -> set[str]:
    return set(map(unquote, table.inputFiles()))


def _plain(path: str) -> str:
    """A file's path without its scheme, which Spark writes in several ways."""
    return re.sub(r"^[a-z0-9]+:(?=/)", "", unquote(path)).replace("///", "/")
