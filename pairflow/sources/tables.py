"""Reading the stored tables, with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Declared schemas of the tables the jobs read.
SCHEMAS = {
    "kv_pairs": "pair_id bigint, key string, value bigint, word string, seq bigint, ts timestamp_ntz",
    "numbers": "num_id bigint, n bigint, batch string, loaded_at timestamp_ntz",
    "word_list": "word_id bigint, word string, source string, added_at timestamp_ntz",
    "nested_records": (
        "rec_id bigint, key string, ord bigint, value struct<name: string, n: bigint>, tags array<string>"
    ),
    "suite_runs": (
        "run_id bigint, started_at timestamp_ntz, host string, n_items bigint, partitions int, "
        "timer string, status string, measure double"
    ),
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string"
    ),
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}


class SchemaMismatch(ValueError):
    """Stored columns differ from the declared schema."""


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``name`` from ``tables_dir`` as stored."""
    return spark.read.parquet(table_path(tables_dir, name))


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def read_declared(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read Parquet at ``path`` with a declared schema, failing on any mismatch.

    The stored schema comes from the file footers (no data is read), and each
    declared column must be present with exactly the declared type, and no other.
    """
    declared = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    stored = spark.read.parquet(path).schema
    stored_types = {f.name: f.dataType for f in stored.fields}
    problems = [f"undeclared column {name}" for name in stored_types if name not in declared.fieldNames()]
    for field in declared.fields:
        if field.name not in stored_types:
            problems.append(f"missing column {field.name}")
        elif stored_types[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored_types[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))
    return spark.read.schema(declared).parquet(path)
