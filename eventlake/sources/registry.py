"""Schema registry: versioned Avro record schemas under a subject.

The registry is metadata - a few schema versions - so it is read on the driver
once when a job starts, the way a registry client fetches the latest version.
Only flat records of ``null``, ``boolean``, ``int``, ``long``, ``string`` and
``bytes`` fields can be read; schemas of other shapes may stand beside them, and
only the records written with them are unreadable.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from eventlake.schemas import REGISTRY
from eventlake.sources.tables import read_table

SUPPORTED_TYPES = ("null", "boolean", "int", "long", "string", "bytes")


@dataclass(frozen=True)
class AvroField:
    name: str
    type: str
    has_default: bool = False
    default: object = None


@dataclass(frozen=True)
class AvroRecord:
    name: str
    fields: tuple[AvroField, ...]

    @property
    def field_names(self) -> list[str]:
        return [f.name for f in self.fields]

    def field(self, name: str) -> AvroField | None:
        for f in self.fields:
            if f.name == name:
                return f
        return None


def parse_record_schema(schema_json: str) -> AvroRecord:
    """Parse a flat Avro record schema, rejecting unsupported shapes."""
    doc = json.loads(schema_json)
    if not isinstance(doc, dict) or doc.get("type") != "record":
        raise ValueError("only Avro record schemas are supported")
    fields = []
    for f in doc.get("fields", []):
        ftype = f.get("type")
        if isinstance(ftype, dict) and set(ftype) == {"type"}:
            ftype = ftype["type"]
        if not isinstance(ftype, str) or ftype not in SUPPORTED_TYPES:
            raise ValueError(f"unsupported Avro field type for {f.get('name')!r}: {ftype!r}")
        fields.append(AvroField(f["name"], ftype, "default" in f, f.get("default")))
    return AvroRecord(doc.get("name", ""), tuple(fields))


@dataclass
class Registry:
    """Writer schemas by id (None for a shape that can't be read), and the versions of each subject."""

    schemas: dict[int, AvroRecord | None]
    versions: dict[str, list[tuple[int, int]]] = field(default_factory=dict)

    def latest_id(self, subject: str) -> int:
        if subject not in self.versions:
            raise KeyError(f"subject {subject!r} is not in the registry")
        return max(self.versions[subject])[1]

    def latest(self, subject: str) -> AvroRecord:
        record = self.schemas[self.latest_id(subject)]
        if record is None:
            raise ValueError(f"the latest schema of subject {subject!r} can't be read")
        return record

    @classmethod
    def from_rows(cls, rows) -> "Registry":
        schemas: dict[int, AvroRecord | None] = {}
        versions: dict[str, list[tuple[int, int]]] = {}
        for r in rows:
            sid = int(r["schema_id"])
            try:
                schemas[sid] = parse_record_schema(r["schema_json"])
            except (ValueError, KeyError, TypeError, AttributeError):
                schemas[sid] = None
            versions.setdefault(r["subject"], []).append((int(r["version"]), sid))
        return cls(schemas, versions)


def read_registry(spark: SparkSession, source: str | DataFrame) -> Registry:
    """Load the registry from a data folder (table ``event_schemas``) or a DataFrame."""
    df = source if isinstance(source, DataFrame) else read_table(spark, source, "event_schemas", REGISTRY)
    return Registry.from_rows(df.select("schema_id", "subject", "version", "schema_json").collect())
