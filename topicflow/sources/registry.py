"""The schema registry: writer schemas by id, read from a registry table.

Frames carry a 4-byte schema id; decoding looks the id up here. The registry
is metadata (a handful of schemas per subject), so it is read once to the
driver to build the decoders, like a serde fetching and caching schemas by id.
"""
from __future__ import annotations

import json
import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REGISTRY_SCHEMA = T.StructType([
    T.StructField("schema_id", T.IntegerType()),
    T.StructField("subject", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("schema_type", T.StringType()),
    T.StructField("schema", T.StringType()),
])

# Registries read per (path, file signature): schema ids are immutable, and
# a new schema changes the files, so a cached registry is never stale.
_CACHE: dict = {}

_PROTO_TYPES = {"int64": "long", "int32": "int", "string": "string"}
_AVRO_PRIMITIVES = ("string", "int", "long")
_PROTO_FIELD = re.compile(r"^\s*(\w+)\s+(\w+)\s*=\s*(\d+)\s*;", re.MULTILINE)


@dataclass(frozen=True)
class RegisteredSchema:
    schema_id: int
    subject: str
    version: int
    schema_type: str
    schema: str
    # Avro: [(name, type)] in writer order; Protobuf: [(number, name, type)]
    fields: tuple = field(default=())


def _avro_fields(text: str) -> tuple:
    doc = json.loads(text)
    out = []
    for f in doc.get("fields", []):
        t = f["type"]
        if isinstance(t, dict) and t.get("type") in _AVRO_PRIMITIVES and "logicalType" not in t:
            t = t["type"]  # with properties, as Java producers write strings
        out.append((f["name"], t if isinstance(t, str) else json.dumps(t)))
    return tuple(out)


def _proto_fields(text: str) -> tuple:
    out = []
    for typ, name, num in _PROTO_FIELD.findall(text):
        out.append((int(num), name, _PROTO_TYPES.get(typ, typ)))
    return tuple(out)


def _signature(spark: SparkSession, path: str):
    """(name, length, modification time) of the files under ``path``, from
    a file-system listing (no Spark job); None if it cannot be listed."""
    try:
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        files = fs.listStatus(p)
        return tuple(sorted((str(st.getPath().getName()), int(st.getLen()),
                             int(st.getModificationTime())) for st in files))
    except Exception:
        return None


class SchemaRegistry:
    """Schemas by id, with lookups by subject."""

    def __init__(self, entries):
        self.entries = {e.schema_id: e for e in entries}

    @classmethod
    def from_rows(cls, rows) -> "SchemaRegistry":
        entries = []
        for r in rows:
            kind = (r["schema_type"] or "AVRO").upper()
            try:
                fields = _avro_fields(r["schema"]) if kind == "AVRO" else _proto_fields(r["schema"])
            except (ValueError, KeyError, TypeError):
                fields = ()
            entries.append(RegisteredSchema(int(r["schema_id"]), r["subject"], r["version"],
                                            kind, r["schema"], fields))
        return cls(entries)

    @classmethod
    def from_table(cls, df: DataFrame) -> "SchemaRegistry":
        rows = df.select(*[f.name for f in REGISTRY_SCHEMA]).collect()
        return cls.from_rows([r.asDict() for r in rows])

    @classmethod
    def read(cls, spark: SparkSession, path: str, fmt: str = "parquet") -> "SchemaRegistry":
        key = (path, fmt, _signature(spark, path))
        if key[2] is None or key not in _CACHE:
            reg = cls.from_table(spark.read.schema(REGISTRY_SCHEMA).format(fmt).load(path))
            if key[2] is None:
                return reg
            _CACHE[key] = reg
        return _CACHE[key]

    @property
    def ids(self) -> list[int]:
        return sorted(self.entries)

    def ids_for(self, subject: str) -> list[int]:
        return sorted(i for i, e in self.entries.items() if e.subject == subject)

    def latest_id(self, subject: str) -> int:
        return max(self.ids_for(subject), key=lambda i: self.entries[i].version)

    def id_of(self, subject: str, fields) -> int:
        """Id of the subject's schema whose fields are exactly ``fields``
        (names in order), as a serializer looking up its declared schema."""
        names = [f[0] for f in fields]
        for i in self.ids_for(subject):
            e = self.entries[i]
            have = [f[1] if e.schema_type == "PROTOBUF" else f[0] for f in e.fields]
            if have == names:
                return i
        raise KeyError(f"no schema of {subject} with fields {names}")

    def avro_writers(self, ids) -> dict:
        """Writer fields by schema id, for schemas that this package decodes."""
        out = {}
        for i in ids:
            e = self.entries[i]
            if e.schema_type != "AVRO":
                raise ValueError(f"schema {i} is not Avro")
            if all(kind in _AVRO_PRIMITIVES for _, kind in e.fields):
                out[i] = list(e.fields)
        return out

    def avro_defaults(self, schema_id: int) -> dict:
        """Default values of a schema's fields, for those that have one."""
        fields = json.loads(self.entries[schema_id].schema)["fields"]
        return {f["name"]: f["default"] for f in fields if "default" in f}

    def to_dataframe(self, spark: SparkSession) -> DataFrame:
        rows = [(e.schema_id, e.subject, e.version, e.schema_type, e.schema)
                for e in self.entries.values()]
        return spark.createDataFrame(rows, REGISTRY_SCHEMA)
