"""User Python functions over pairs: one-to-one, one-to-many and binary reducers.

These are the slow path, for logic Spark's built-in functions cannot express.
All three move data in Arrow batches, never row by row through pickling:

* ``python_map``: an Arrow-optimised Python UDF;
* ``python_flat_map``: ``mapInArrow`` calling the function per row and
  emitting the produced pairs batch by batch;
* ``python_reduce``: rows hashed by key and sorted by (key, order) within each
  partition, then one pass folds each key while streaming the batches, so
  memory stays fixed whatever a key's size.

A left fold of an arbitrary binary function is sequential by definition, so
one key's rows are folded by one task.  If the function is associative, pass
``associative=True``: rows are sorted by (key, order) over all partitions, each
partition folds its stretches of keys, and the few keys that go on in the next
partition are joined in order after, which splits a hot key.
``fold_in_stretches`` is for any other function over long keys: it stores every
key's running result after each stretch of the order, so that a stopped run
goes on from there.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType, _parse_datatype_string

from pairflow.storage import path_exists, subfolders

STRETCH_ROWS = 1 << 28  # folded before the running results are stored
HELD_KEYS = 100_000  # of a partition, with their partial results, before these are sent on


def python_map(df: DataFrame, fn: Callable, return_type: DataType | str, inputs: Sequence[str], output: str,
               keep: Sequence[str] = ()) -> DataFrame:
    """Apply a one-to-one Python function to ``inputs``; result in ``output``."""
    udf = F.udf(fn, return_type, useArrow=True)
    return df.select(*keep, udf(*[F.col(c) for c in inputs]).alias(output))


def python_flat_map(df: DataFrame, fn: Callable[..., Iterable[tuple]], inputs: Sequence[str],
                    schema: StructType | str) -> DataFrame:
    """Apply a one-to-many Python function; each returned tuple becomes a row."""
    out_schema = _parse_datatype_string(schema) if isinstance(schema, str) else schema
    names = [f.name for f in out_schema.fields]
    cols = list(inputs)

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in cols]
            out: list[list] = [[] for _ in names]
            for args in zip(*columns):
                for produced in fn(*args) or ():
                    for i, v in enumerate(produced):
                        out[i].append(v)
            yield pa.RecordBatch.from_arrays(
                [pa.array(out[i], type=_arrow_type(out_schema.fields[i].dataType)) for i in range(len(names))],
                names=names,
            )

    return df.select(*cols).mapInArrow(run, out_schema)


def _arrow_type(dt: DataType):
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(dt)


def python_reduce(df: DataFrame, key: str, value: str, fn: Callable, order_by: Sequence[str],
                  value_type: str, associative: bool = False, chunk_width: int | None = None,
                  commutative: bool = False) -> DataFrame:
    """Ordered left fold of a Python binary function per key, seeded by the first value.

    Null values are dropped first; keys with none give no row.  With
    ``associative=True`` stretches of a key's order are folded separately and
    then combined.  They end where a partition of the sorted rows ends, so most
    keys have one; finding these ends takes an extra look at the input.  With
    ``chunk_width`` they end at its multiples in the first order column
    (integral) instead, without that look but with more stretches to combine.
    With ``commutative=True`` (which implies associative) order does not
    matter: each partition combines its rows per key before the shuffle, so
    little more than one partial per key and partition crosses the network.
    """
    order_cols = [f"o{i}" for i in range(len(order_by))]
    live = df.where(F.col(value).isNotNull()).select(
        F.col(key).alias("key"), F.col(value).alias("v"),
        *[F.col(o).alias(n) for o, n in zip(order_by, order_cols)],
    )
    key_type = dict(live.dtypes)["key"]
    if commutative:
        partials = _combine_locally(live, fn, key_type, value_type)
        return _sequential_fold(partials.withColumnRenamed("value", "v"), ["key"], [], fn, key_type, value_type)
    if not associative:
        return _sequential_fold(live, ["key"], order_cols, fn, key_type, value_type)
    if chunk_width is None:
        dealt = live.repartitionByRange("key", *order_cols).sortWithinPartitions("key", *order_cols)
        dealt = dealt.withColumn("chunk", F.spark_partition_id().cast("bigint"))  # ascends with the order
        partial = _fold_sorted(dealt.select("key", "chunk", "v"), ["key", "chunk"], fn, key_type, value_type, extra_out="chunk bigint")
    else:
        live = live.withColumn("chunk", F.floor(F.col("o0") / F.lit(chunk_width)).cast("bigint"))
        partial = _sequential_fold(live, ["key", "chunk"], order_cols, fn, key_type, value_type,
                                   extra_out="chunk bigint")
    partial = partial.withColumnRenamed("value", "v").withColumnRenamed("chunk", "o0")
    return _sequential_fold(partial, ["key"], ["o0"], fn, key_type, value_type)


def _finished(spark, folder: str) -> dict[str, str]:
    """The complete tables in ``folder`` by the part of their name before the dash."""
    names = subfolders(spark, folder)
    return {n.split("-")[0]: os.path.join(folder, n) for n in names if path_exists(spark, os.path.join(folder, n, "_SUCCESS"))}


def fold_in_stretches(df: DataFrame, key: str, value: str, fn: Callable, order_by: Sequence[str],
                      value_type: str, folder: str, stretch_rows: int = STRETCH_ROWS) -> DataFrame:
    """The left fold of ``python_reduce`` for any function, stretch by stretch: (key, value).

    The first order column (a number) is cut into stretches of about
    ``stretch_rows`` rows; rows with an equal first order value stay together.
    Each stretch goes on from every key's running result and stores the new
    ones in ``folder``.  Called again with the same folder, a stopped run
    resumes after its last complete stretch.  The folder belongs to one input
    and one function; what an interrupted attempt left there is passed over.
    """
    spark = df.sparkSession
    order_cols = [f"o{i}" for i in range(len(order_by))]
    live = df.where(F.col(value).isNotNull()).select(
        F.col(key).alias("key"), F.col(value).cast(value_type).alias("v"), *[F.col(o).alias(n) for o, n in zip(order_by, order_cols)])

    def store(rows: DataFrame, name: str) -> DataFrame:
        path = os.path.join(folder, f"{name}-{uuid.uuid4().hex}")
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    done = _finished(spark, folder)
    if "cuts" in done:
        cuts = spark.read.parquet(done["cuts"])
    else:
        n = max(1, -(-df.count() // stretch_rows))
        places = F.percentile_approx("o0", F.lit([i / n for i in range(1, n)] or [0.5]), F.lit(10 * n))
        found = live.agg(places.alias("cuts")).select(F.array_distinct("cuts").alias("cuts"))
        cuts = store(found.withColumn("cuts", F.when(F.lit(n > 1), F.col("cuts"))), "cuts")
    inner = cuts.first()["cuts"] or []
    results = None
    for i, (after, last) in enumerate(zip([None, *inner], [*inner, None])):
        name = f"stretch{i:06d}"
        if name in done:
            results = spark.read.parquet(done[name])
            continue
        rows = live if after is None else live.where(F.col("o0") > after)
        if last is not None:
            rows = rows.where((F.col("o0") <= last) | F.col("o0").isNull())
        if results is not None:  # a running result has no order values, so it comes before the stretch
            earlier = results.select("key", F.col("value").alias("v"), *(F.lit(None).cast(live.schema[o].dataType).alias(o) for o in order_cols))
            rows = rows.unionByName(earlier)
        results = store(_sequential_fold(rows, ["key"], order_cols, fn, dict(live.dtypes)["key"], value_type), name)
    return results


def _combine_locally(live: DataFrame, fn: Callable, key_type: str, value_type: str, held_keys: int = HELD_KEYS) -> DataFrame:
    """Partial results (key, value) of each partition, folded in arrival order; at most HELD_KEYS keys are held."""
    out_type = _parse_datatype_string(f"key {key_type}, value {value_type}")

    def run(batches):
        import pyarrow as pa

        def partials():
            return pa.RecordBatch.from_arrays(
                [pa.array(list(acc), type=_arrow_type(out_type.fields[0].dataType)),
                 pa.array(list(acc.values()), type=_arrow_type(out_type.fields[1].dataType))],
                names=["key", "value"],
            )

        acc: dict = {}
        for batch in batches:
            for k, v in zip(batch.column("key").to_pylist(), batch.column("v").to_pylist()):
                acc[k] = fn(acc[k], v) if k in acc else v
            if len(acc) > held_keys:
                yield partials()
                acc = {}
        yield partials()

    return live.select("key", "v").mapInArrow(run, out_type)


def _sequential_fold(live: DataFrame, group: list[str], order_cols: list[str], fn: Callable,
                     key_type: str, value_type: str, extra_out: str | None = None) -> DataFrame:
    """Fold ``v`` per ``group`` in ``order_cols`` order, streaming sorted partitions."""
    sorted_rows = live.repartition(*group).sortWithinPartitions(*group, *order_cols)
    return _fold_sorted(sorted_rows.select(*group, *order_cols, "v"), group, fn, key_type, value_type, extra_out)


def _fold_sorted(sorted_rows: DataFrame, group: list[str], fn: Callable, key_type: str, value_type: str,
                 extra_out: str | None = None) -> DataFrame:
    """Fold ``v`` over the rows of a partition that follow each other with an equal ``group``."""
    schema = f"key {key_type}, " + (f"{extra_out}, " if extra_out else "") + f"value {value_type}"
    out_type = _parse_datatype_string(schema)
    out_names = [f.name for f in out_type.fields]
    group = list(group)

    def run(batches):
        import pyarrow as pa

        arrow_types = [_arrow_type(f.dataType) for f in out_type.fields]
        current = None
        acc = None
        rows: list[list] = [[] for _ in out_names]

        def flush():
            if current is not None:
                for i, part in enumerate(current):
                    rows[i].append(part)
                rows[-1].append(acc)

        for batch in batches:
            keys = list(zip(*[batch.column(g).to_pylist() for g in group]))
            values = batch.column("v").to_pylist()
            for k, v in zip(keys, values):
                if k != current or current is None:
                    flush()
                    current, acc = k, v
                else:
                    acc = fn(acc, v)
            if len(rows[0]) >= 4096:
                yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(rows, arrow_types)], names=out_names)
                rows = [[] for _ in out_names]
        flush()
        yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(rows, arrow_types)], names=out_names)

    return sorted_rows.mapInArrow(run, out_type)
