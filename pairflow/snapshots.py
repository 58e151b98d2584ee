"""Tables replaced part by part, with one small file that names the current parts.

Rows are stored by a part column.  A write puts the parts that it changes in a
folder of its own and then publishes the next version: a file that names, for
every part, the folder with its rows.  So a reader sees all of a write or
nothing of it, rows of a version stay readable while the next one is written,
and a write that stops half-way leaves only a folder that no version names.

    path/_versions/0000000007.json    {"name=keys": "write=3f..", "name=digits": "write=a0.."}
    path/write=3f../name=keys/...
"""

from __future__ import annotations

import json
import os
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from pairflow.storage import read_file, stored_files, subfolders, write_new_file

VERSIONS = "_versions"


class Version(NamedTuple):
    """The folder with the current rows of every part ("column=value")."""

    number: int
    parts: dict[str, str]


def newest(spark: SparkSession, path: str) -> Version:
    """The version published last; number -1 without parts if there is none."""
    files = stored_files(spark, os.path.join(path, VERSIONS))
    if not files:
        return Version(-1, {})
    name = files[-1][0]
    return Version(int(name.removesuffix(".json")), json.loads(read_file(spark, os.path.join(path, VERSIONS, name))))


def store(rows: DataFrame, path: str, column: str, fmt: str = "parquet", **options: str) -> dict[str, str]:
    """Write ``rows`` by ``column`` into a new folder; returns the parts, which no reader sees yet."""
    folder = f"write={uuid.uuid4().hex}"
    rows.write.partitionBy(column).format(fmt).options(**options).save(os.path.join(path, folder))
    return {p: folder for p in subfolders(rows.sparkSession, os.path.join(path, folder)) if p.startswith(f"{column}=")}


def publish(spark: SparkSession, path: str, parts: dict[str, str]) -> Version:
    """Make ``parts`` current; all others stay.  Writers at the same time each get a version of their own."""
    while True:
        last = newest(spark, path)
        version = Version(last.number + 1, last.parts | parts)
        if publish_as(spark, path, version):
            return version


def publish_as(spark: SparkSession, path: str, version: Version) -> bool:
    """Publish exactly this version; False if one with its number exists."""
    return write_new_file(spark, os.path.join(path, VERSIONS, f"{version.number:010d}.json"), json.dumps(version.parts))


def read_version(spark: SparkSession, path: str, version: Version, schema: StructType | str, fmt: str = "parquet",
                 **options: str) -> DataFrame:
    """The rows of ``version``; ``schema`` names the stored columns, the part column among them."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not version.parts:
        return spark.createDataFrame([], schema)
    folders = [os.path.join(path, folder, part) for part, folder in version.parts.items()]
    stored = StructType([*schema.fields]).add("write", StringType())
    reader = spark.read.format(fmt).schema(stored).options(**options).option("basePath", path)
    return reader.load(folders).select(*(f"`{c}`" for c in schema.names))


def replaced_folders(spark: SparkSession, path: str) -> list[str]:
    """Stored parts that the newest version no longer names: free to remove once no reader uses an older version."""
    current = newest(spark, path).parts
    writes = [w for w in subfolders(spark, path) if w.startswith("write=")]
    return [os.path.join(path, w, p) for w in writes for p in subfolders(spark, os.path.join(path, w))
            if current.get(p) != w]
