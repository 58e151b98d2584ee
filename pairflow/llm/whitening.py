"""Whitening of embeddings by exact linear algebra.

Vectors are rounded to integers, so the scatter matrix of the distinct ones is
an exact integer matrix.  Its characteristic polynomial is computed modulo
many primes (Hessenberg reduction), each prime in a Spark task, and put
together by Chinese remaindering.  All its roots are real, so the signs of its
shifted coefficients tell how many lie above any number; that isolates the
greatest roots, and bisection refines them.  Inverse iteration in fixed-point
numbers gives the component of each.
"""

from __future__ import annotations

from decimal import Decimal
from math import comb, isqrt, prod
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairflow.sources.tables import read_table
from pairflow.storage import job_dir

UNITS = 256  # integer steps of a vector entry per 1.0
COMPONENTS = 4
PRIMES_TOGETHER = 16
BITS = 160  # of a fixed-point number behind the point
BLOCK_ROWS = 4096


def quantised(vector: Column, units: int = UNITS) -> Column:
    """The vector's entries times ``units``, rounded down to integers; null if any entry is null, NaN or infinite."""
    entries = vector.cast("array<double>")
    finite = F.forall(entries, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(entries, lambda x: F.floor(x * units)))


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact matrix product of integer matrices, as Python integers."""
    most = int(max(abs(a).max(initial=0), abs(b).max(initial=0)))
    if most * most * a.shape[1] < 1 << 53:  # exact in doubles
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64).astype(object)
    half = most.bit_length() // 2 + 1
    if abs(a).max() < 1 << half:
        return _product(a, b & ((1 << half) - 1)) + _product(a, b >> half) * (1 << half)
    return _product(a & ((1 << half) - 1), b) + _product(a >> half, b) * (1 << half)


def scatter(vectors: DataFrame) -> tuple[int, list[int], list[list[int]]]:
    """For a column ``x`` of distinct integer vectors: their number n, sums S, and n times the sum of x x' less S S'.

    Every task sends one matrix, rows of the matrices are added up in Spark,
    and only the sums reach the caller.
    """

    def run(batches):
        n, total = 0, None
        for batch in batches:
            lists = batch.column(0)
            for at in range(0, len(lists), BLOCK_ROWS):
                part = lists.slice(at, BLOCK_ROWS)
                x = part.flatten().to_numpy().reshape(len(part), -1)
                x = np.column_stack([np.ones(len(x), np.int64), x])
                total = _product(x.T, x) + (0 if total is None else total)
                n += len(x)
        if n:
            size = len(total)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(np.arange(size), size)), pa.array(np.tile(np.arange(size), size)),
                pa.array([str(v) for v in total.ravel()])], names=["i", "j", "v"])

    rows = vectors.select("x").mapInArrow(run, "i bigint, j bigint, v string")
    cells = rows.groupBy("i", "j").agg(F.sum(F.col("v").cast("decimal(38,0)")).alias("v")).collect()
    if not cells:
        return 0, [], []
    full = {(r[0], r[1]): int(r[2]) for r in cells}
    d = isqrt(len(cells)) - 1
    n, sums = full[0, 0], [full[0, j] for j in range(1, d + 1)]
    return n, sums, [[n * full[i + 1, j + 1] - sums[i] * sums[j] for j in range(d)] for i in range(d)]


def primes(count: int, below: int = 1 << 31) -> list[int]:
    """The greatest primes below a power of two; products of two residues fit into 63 bits."""
    found, candidate = [], below - 1
    while len(found) < count:
        # Bases that suffice for every number below 3.4 * 10^9.
        if all(_passes(candidate, base) for base in (2, 3, 5, 7)):
            found.append(candidate)
        candidate -= 2
    return found


def _passes(n: int, base: int) -> bool:
    """One round of the Miller-Rabin test."""
    twos = ((n - 1) & (1 - n)).bit_length() - 1
    x = pow(base, (n - 1) >> twos, n)
    return x in (1, n - 1) or any((x := x * x % n) == n - 1 for _ in range(twos - 1))


def polynomial_modulo(matrix: list[list[int]], p: int) -> list[int]:
    """Coefficients of det(t I - matrix) modulo the prime ``p``, the constant one first."""
    h = np.array([[v % p for v in row] for row in matrix], np.int64)
    d = len(h)
    for k in range(d - 2):  # similar matrices, until only one diagonal is left below the main one
        below = np.flatnonzero(h[k + 1:, k])
        if not len(below):
            continue
        pivot = k + 1 + below[0]
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factor = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2:] = (h[k + 2:] - factor[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2:] * factor % p).sum(axis=1)) % p
    rows = np.zeros((d + 1, d + 1), np.int64)  # the polynomials of the leading square parts
    rows[0, 0] = 1
    for k in range(d):
        rows[k + 1, 1:] = rows[k, :-1]
        rows[k + 1] = (rows[k + 1] - h[k, k] * rows[k] % p) % p
        chain = 1
        for i in range(k - 1, -1, -1):
            chain = chain * int(h[i + 1, i]) % p
            rows[k + 1] = (rows[k + 1] - chain * int(h[i, k]) % p * rows[i] % p) % p
    return rows[d].tolist()


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """The exact coefficients of det(t I - matrix), the constant one first; primes are dealt over Spark's tasks."""
    d = len(matrix)
    norm = max(sum(abs(v) for v in row) for row in matrix)  # no eigenvalue is greater
    bound = 2 * max(comb(d, k) * norm ** k for k in range(d + 1)) + 1
    moduli = primes(bound.bit_length() // 30 + 1)
    sent = spark.sparkContext.broadcast(matrix)

    def run(batches):
        for batch in batches:
            p = batch.column(0).to_pylist()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([polynomial_modulo(sent.value, q) for q in p])], names=["p", "c"])

    table = spark.createDataFrame([(p,) for p in moduli], "p bigint").repartition(-(-len(moduli) // PRIMES_TOGETHER))
    residues = {r["p"]: r["c"] for r in table.mapInArrow(run, "p bigint, c array<bigint>").collect()}
    whole = prod(moduli)
    parts = [(whole // p) * pow(whole // p, -1, p) for p in moduli]
    out = [sum(part * residues[p][k] for part, p in zip(parts, moduli)) % whole for k in range(d + 1)]
    return [c - whole if 2 * c > whole else c for c in out]


def roots_above(polynomial: list[int], t: int) -> int:
    """How many roots are greater than the integer ``t``; right if all roots are real, as a symmetric matrix's are.

    That is the number of sign changes in the coefficients of the polynomial of (x + t).
    """
    c = list(polynomial)
    for i in range(len(c) - 1):
        for k in range(len(c) - 2, i - 1, -1):
            c[k] += t * c[k + 1]
    signs = [v > 0 for v in c if v]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _scaled(polynomial: list[int], bits: int) -> list[int]:
    """The polynomial whose roots are 2^bits times those of ``polynomial``."""
    d = len(polynomial) - 1
    return [c << bits * (d - i) for i, c in enumerate(polynomial)]


def greatest_roots(polynomial: list[int], count: int, bits: int = BITS) -> list[int]:
    """The greatest positive roots times 2^bits, falling, each as often as it occurs: the last integer below.

    Counting roots splits an interval until it holds only one.  Its sign then
    finds the root; one that occurs several times is found by counting alone.
    """
    d = len(polynomial) - 1
    # No root is above twice the greatest k-th root of the coefficient k places below the first.
    top = 1 << 2 + max((abs(polynomial[d - k]).bit_length() // k for k in range(1, d + 1)), default=0)
    fine, found = _scaled(polynomial, bits), []
    for k in range(1, min(count, roots_above(polynomial, 0)) + 1):
        low, high, above = 0, top, (roots_above(polynomial, 0), 0)
        while high - low > 1 and above[0] - above[1] > 1:
            middle = (low + high) // 2
            n = roots_above(polynomial, middle)
            low, high, above = (middle, high, (n, above[1])) if n >= k else (low, middle, (above[0], n))
        low, high, single = low << bits, high << bits, above[0] - above[1] == 1
        while high - low > 1:
            middle = (low + high) // 2
            if single:
                value = 0
                for c in reversed(fine):
                    value = value * middle + c
                below = value != 0 and (value < 0) == (above[1] % 2 == 0)
            else:
                below = roots_above(fine, middle) >= k
            low, high = (middle, high) if below else (low, middle)
        found.append(low)
    return found


def component(matrix: list[list[int]], root: int, earlier: list[np.ndarray], bits: int = BITS) -> np.ndarray:
    """The unit vector that ``matrix`` stretches by ``root`` / 2^bits, times 2^bits: inverse iteration.

    It is orthogonal to the ``earlier`` ones, also where they share its root.
    """
    d = len(matrix)
    v = np.array([(1 << bits) // (1 + (i + len(earlier)) % d) for i in range(d)], object)
    for _ in range(3):
        for e in earlier:
            v = v - (e * (int((e * v).sum()) >> bits) >> bits)
        v = v * (1 << bits) // max(isqrt(int((v * v).sum())), 1)
        rows = np.empty((d, d + 1), object)
        rows[:, :d] = [[x << bits for x in row] for row in matrix]
        rows[:, d] = v
        rows[range(d), range(d)] -= root
        for k in range(d):
            pivot = k + int(np.argmax(abs(rows[k:, k])))
            rows[[k, pivot]] = rows[[pivot, k]]
            rows[k, k] = rows[k, k] or 1  # the null space: the least number there is
            factor = rows[k + 1:, k] * (1 << bits) // rows[k, k]
            rows[k + 1:, k:] -= factor[:, None] * rows[k, k:] >> bits
        for k in range(d - 1, -1, -1):
            v[k] = (int(rows[k, d] - (rows[k, k + 1:d] * v[k + 1:] >> bits).sum()) << bits) // rows[k, k]
    for e in earlier:
        v = v - (e * ((e * v).sum() >> bits) >> bits)
    return v * (1 << bits) // isqrt(int((v * v).sum()))


class Whitening(NamedTuple):
    """Components of the covariance with a positive eigenvalue, the greatest first."""

    n: int  # distinct vectors
    sums: list[int]  # of each dimension over them
    components: np.ndarray  # one unit vector per row
    eigenvalues: list[float]  # of the covariance of the integer vectors
    explained: list[float]  # the share of the whole variance


def fit(spark: SparkSession, distinct: DataFrame, count: int = COMPONENTS) -> Whitening:
    """The first components of a column ``x`` of distinct integer vectors of one length."""
    n, sums, matrix = scatter(distinct)
    trace = sum(matrix[i][i] for i in range(len(matrix)))
    if not trace:
        return Whitening(n, sums, np.zeros((0, len(sums))), [], [])
    roots = greatest_roots(characteristic_polynomial(spark, matrix), count)
    found = []
    for root in roots:
        found.append(component(matrix, root, found))
    return Whitening(
        n, sums, np.array([[x / (1 << BITS) for x in v] for v in found]),
        [root / (n * n << BITS) for root in roots], [root / (trace << BITS) for root in roots])


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``id`` and ``x`` of integer vectors replaced by ``id``, ``deviation`` and ``whitened``.

    ``deviation`` (decimal) is the exact sum of (n x - S)^2 over the dimensions,
    ``whitened`` the projections on the components, each over its standard
    deviation.
    """
    sent = vectors.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        n, sums, components, eigenvalues, _ = sent.value
        mean = np.array([s / n for s in sums]) if n else np.zeros(0)
        scaled = components.T / np.sqrt(eigenvalues)
        squares = sum(s * s for s in sums)
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                ids, lists = (c.slice(at, BLOCK_ROWS) for c in batch.columns)
                x = lists.flatten().to_numpy().reshape(len(lists), -1)
                small = int(abs(x).max()) * max(map(abs, [*sums, int(abs(x).max())])) * len(sums) < 1 << 63
                exact = x if small else x.astype(object)
                lengths, cross = (exact * exact).sum(axis=1).tolist(), (exact * np.array(sums, exact.dtype)).sum(axis=1).tolist()
                deviation = [Decimal(n * n * a - 2 * n * b + squares) for a, b in zip(lengths, cross)]
                out = (x - mean) @ scaled
                bounds = pa.array(np.arange(len(x) + 1, dtype=np.int32) * out.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(deviation, pa.decimal128(38, 0)), pa.ListArray.from_arrays(bounds, pa.array(out.ravel()))],
                    names=["id", "deviation", "whitened"])

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.select("id", "x").mapInArrow(run, f"id {kind}, deviation decimal(38,0), whitened array<double>")


def whiten_embeddings(
        table: DataFrame, count: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, Whitening, float]:
    """Every vector on the first components of all distinct ones, with the model and its largest error.

    The table has ``id_col``, ``deviation`` and ``whitened`` as ``whiten`` gives
    them; the error is the largest absolute entry of the covariance of the
    whitened distinct vectors less the identity.  Rows whose vector is null or
    empty, holds a null, NaN or infinite entry, or hasn't the length that most
    distinct vectors have (the greater on a tie) take no part.  Repeated rows
    stay, and count once for the components; if all vectors are alike there is no component.
    Other columns are not carried.
    """
    spark = table.sparkSession
    path = job_dir(spark, "vectors")
    table.select(F.col(id_col).alias("id"), quantised(F.col(vector_col)).alias("x")).where("size(x) > 0").write.parquet(path)
    vectors = spark.read.parquet(path)
    distinct = vectors.select("x").distinct()
    common = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = common["size"] if common else 0
    vectors = vectors.where(F.size("x") == size)
    distinct_path = job_dir(spark, "vectors")
    distinct.where(F.size("x") == size).write.parquet(distinct_path)
    distinct = spark.read.parquet(distinct_path)
    model = fit(spark, distinct, count)
    k = len(model.components)
    if not k:
        return whiten(vectors.limit(0), model).withColumnRenamed("id", id_col), model, 0.0
    fitted = whiten(distinct.select(F.lit(0).alias("id"), "x"), model)
    pairs = [(i, j) for i in range(k) for j in range(i + 1)]
    covariances = fitted.agg(*(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs)).first()
    error = max(abs(c - (i == j)) for c, (i, j) in zip(covariances, pairs))
    return whiten(vectors, model).withColumnRenamed("id", id_col), model, float(error)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's place on each of the first four components, one row per component."""
    rows, model, error = whiten_embeddings(read_table(spark, tables_dir, "embeddings"))
    explained = F.array(*map(F.lit, model.explained)).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"),
        F.col("deviation").try_cast("bigint").alias("deviation"), "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))
