"""Layered tables (bronze, silver, gold) stored as Parquet in the warehouse.

Every layer write replaces all rows of its table. Three schema rules exist:

* ``merge``  - columns the table already has keep their place; columns missing
  from the new rows are written as typed NULLs; new columns are appended.
* ``strict`` - like ``merge`` but a column the table lacks is refused.
* ``replace`` - rows and schema are both replaced.

A column whose type differs from the table's is refused under ``merge`` and
``strict``; whether a type may hold NULLs makes no difference. A refused write raises
before anything is written, so the table is left unchanged.

Every write goes to a new version folder below the table's folder. The newest folder
that Spark marked as complete is the table, so a failed write changes nothing, a
table can be written from its own rows, and earlier results stay readable. Old
versions are kept until the warehouse's owner removes them. The schema that a version was
written with lies beside its folder, since partition columns lose their type in folder
names. The session catalog has a view ``<layer>.<table>`` of the newest version for SQL.
"""

from __future__ import annotations

import json
import threading
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeline.sources.files import file_system, path_exists, read_text, write_text

LAYERS = ("bronze", "silver", "gold")
_catalog_lock = threading.Lock()


class SchemaConflict(ValueError):
    """A write whose columns do not fit the existing table under the chosen rule."""


def nullable(dtype: T.DataType) -> T.DataType:
    """The type with every field, element and map value allowed to be NULL, as Parquet reads it."""
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, nullable(f.dataType), True) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(nullable(dtype.elementType), True)
    if isinstance(dtype, T.MapType):
        return T.MapType(nullable(dtype.keyType), nullable(dtype.valueType), True)
    return dtype


def align_to_table(df: DataFrame, existing: T.StructType, allow_new: bool) -> DataFrame:
    """Project ``df`` onto the schema of an existing table (see module rules)."""
    incoming = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in existing.fields:
        if field.name in incoming:
            if nullable(incoming[field.name]) != nullable(field.dataType):
                raise SchemaConflict(
                    f"column {field.name}: table has {field.dataType.simpleString()}, "
                    f"write has {incoming[field.name].simpleString()}")
            cols.append(F.col(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    known = set(existing.fieldNames())
    new = [name for name in df.columns if name not in known]
    if new and not allow_new:
        raise SchemaConflict(f"columns the table lacks: {', '.join(new)}")
    return df.select(*cols, *[F.col(n) for n in new])


class TableStore:
    """Reads and writes layered tables under a warehouse root folder.

    ``root`` defaults to the session's ``spark.sql.warehouse.dir``, which on a
    cluster names shared storage.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")

    def path(self, name: str) -> str:
        namespace, table = name.split(".")
        return f"{self.root}/{namespace}.db/{table}"

    def create_namespaces(self, namespaces=LAYERS) -> list[str]:
        for ns in namespaces:
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {ns}")
        return [db.name for db in self.spark.catalog.listDatabases()]

    def versions(self, name: str) -> list[str]:
        """Folders of the table's complete versions, oldest first."""
        fs, folder = file_system(self.spark, self.path(name))
        if not fs.exists(folder):
            return []
        names = sorted(s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory())
        return [f"{self.path(name)}/{v}" for v in names if v.startswith("version-")
                and path_exists(self.spark, f"{self.path(name)}/{v}/_SUCCESS")]

    def read_version(self, version: str) -> DataFrame:
        """One version's rows with the schema it was written with."""
        stored = read_text(self.spark, f"{version}.schema.json")
        reader = self.spark.read.schema(T.StructType.fromJson(json.loads(stored))) if stored else self.spark.read
        return reader.parquet(version)

    def existing_schema(self, name: str) -> T.StructType | None:
        """Schema of the table's newest version; None for a table that was never written."""
        versions = self.versions(name)
        return self.read_version(versions[-1]).schema if versions else None

    def write(self, df: DataFrame, name: str, rule: str = "merge",
              partition_by: list[str] | None = None) -> DataFrame:
        """Replace the table's rows with ``df`` under a schema rule; returns the written
        version projected onto ``df``'s columns, which later writes leave as it is."""
        if rule not in ("merge", "strict", "replace"):
            raise ValueError(f"unknown schema rule {rule!r}")
        out = df
        existing = None if rule == "replace" else self.existing_schema(name)
        if existing is not None:
            out = align_to_table(df, existing, allow_new=(rule == "merge"))
        writer = out.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        version = f"{self.path(name)}/version-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        write_text(self.spark, f"{version}.schema.json", nullable(out.schema).json())
        writer.parquet(version)
        self._register(name, version)
        return self.read_version(version).select(*df.columns)

    def _register(self, name: str, version: str) -> None:
        location = version.replace("`", "``")
        typed = ", ".join(f"CAST(`{f.name.replace('`', '``')}` AS {f.dataType.simpleString()})"
                          f" AS `{f.name.replace('`', '``')}`" for f in self.read_version(version).schema.fields)
        with _catalog_lock:
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name.split('.')[0]}")
            self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {typed} FROM parquet.`{location}`")

    def read(self, name: str) -> DataFrame:
        """The newest complete version of the table."""
        versions = self.versions(name)
        if not versions:
            raise LookupError(f"table {name} was never written")
        return self.read_version(versions[-1])

    def restore(self, name: str) -> DataFrame:
        """Undo the last write: the version before it is copied to the top, schema included."""
        versions = self.versions(name)
        if len(versions) < 2:
            raise LookupError(f"table {name} has no earlier version")
        return self.write(self.read_version(versions[-2]), name, rule="replace")

    def row_count(self, name: str) -> int:
        return self.read(name).count()
