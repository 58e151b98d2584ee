"""Quality rules for documents: fixed rules, and outliers among documents of the same kind.

Each document becomes a vector of transformed statistics.  For every language
and source the minimum-covariance-determinant estimate gives the centre and
spread of its regular documents: from medians and quartile ranges on, the
nearest three quarters of the documents give the next mean and covariance, a
few times over.  A document far from that centre, by Mahalanobis distance, is
rejected.  Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairflow.llm.joins import small_side
from pairflow.sources.tables import read_table
from pairflow.storage import shared_dir

LEAST_WORDS = 50
MOST_REPEATED = 50  # per cent of the words
CORE = 0.75  # share of a group that its estimate comes from
STEPS = 3
# Least standard deviation of each statistic beside those before it.  A group's own estimate decides wherever it is
# larger; these are for statistics that are the same in all regular documents, or follow from the others.
FLOORS = {"x0": 0.04, "x1": 0.15, "x2": 0.3, "x3": 0.3}
# Rejected beyond this squared distance; of normally distributed documents about one in 80,000 lies there.
FAR = 28.0
SENT_GROUPS = 1 << 16  # estimates of up to so many groups (10 MB) are sent to the documents

_GAP = r"[\x20\x09-\x0D]+"
_AXES = list(FLOORS)
_PAIRS = [(i, j) for i in range(len(_AXES)) for j in range(i + 1)]


def _bind(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, and only where the result is."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column) -> Column:
    """How many elements stand in a window of three that occurs twice or more in the array."""
    def grams(w):
        return F.slice(F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))), 1, F.size(w) - 2)

    def covered(at):  # positions of repeated windows, ascending
        reach = F.transform(at, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - x, F.lit(3))))
        return F.aggregate(reach, F.lit(0).cast("bigint"), lambda a, b: a + b)

    def positions(ordered):  # equal windows are neighbours
        hits = F.transform(ordered, lambda s, i: F.when(
            (s["h"] == F.get(ordered, i + 1)["h"]) | (s["h"] == F.get(ordered, i - 1)["h"]), s["i"]))
        return F.array_sort(F.array_compact(hits))

    def count(g):
        ordered = F.sort_array(F.transform(g, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(g)) == F.size(g), F.lit(0).cast("bigint")).otherwise(
            _bind(ordered, lambda o: _bind(positions(o), covered)))

    return F.when(F.size(words) < 4, F.lit(0).cast("bigint")).otherwise(_bind(grams(words), count))


def statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with counts of words, their code points, symbols, repeated lines and repeated words."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")
    split = docs.select(*others, text).withColumn("words", F.array_remove(F.split("text", _GAP), ""))
    lines = F.filter(F.split("text", "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\n\x0b\x0c\r"))) > 0)
    return split.select(
        *others,
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        _bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"))


def _vector() -> dict[str, Column]:
    """The transformed statistics: word length, symbols, repeated lines, repeated words."""
    return {
        "x0": F.log(F.col("word_chars") / F.greatest("n_words", F.lit(1)) + 1),
        "x1": F.log1p(20 * F.col("n_symbols") / F.greatest("word_chars", F.lit(1))),
        "x2": F.log1p(F.col("n_dup_lines")),
        "x3": F.log1p(10 * F.col("n_repeat_words") / F.greatest("n_words", F.lit(1))),
    }


def _whitened(groups: DataFrame) -> DataFrame:
    """Groups with means m* and covariances c*_*, plus w*_*: the matrix that maps offsets to unit spread.

    It is the inverse of the covariance's Cholesky factor, one entry per column.
    """
    n = len(_AXES)
    for j in range(n):
        for i in range(j, n):
            rest = F.col(f"c{i}_{j}")
            for k in range(j):
                rest -= F.col(f"l{i}_{k}") * F.col(f"l{j}_{k}")
            groups = groups.withColumn(f"l{i}_{j}", F.sqrt(F.greatest(rest, F.lit(FLOORS[_AXES[i]] ** 2))) if i == j else rest / F.col(f"l{j}_{j}"))
    for j in range(n):
        for i in range(j, n):
            rest = F.lit(1.0 if i == j else 0.0)
            for k in range(j, i):
                rest -= F.col(f"l{i}_{k}") * F.col(f"w{k}_{j}")
            groups = groups.withColumn(f"w{i}_{j}", rest / F.col(f"l{i}_{i}"))
    return groups.select("group", *(f"m{i}" for i in range(n)), *(f"w{i}_{j}" for i, j in _PAIRS))


def _distances(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows with ``far``, the squared distance from their group's centre; null where the group has no estimate."""
    far = F.lit(0.0)
    for i in range(len(_AXES)):
        offset = F.lit(0.0)
        for j in range(i + 1):
            offset += F.col(f"w{i}_{j}") * (F.col(_AXES[j]) - F.col(f"m{j}"))
        far += offset * offset
    own = rows.columns
    return rows.join(groups, "group", "left").select(*(F.col(f"`{c}`") for c in own if c != "far"), far.alias("far"))


def group_estimates(rows: DataFrame) -> DataFrame:
    """Centre and whitening matrix of every ``group`` of rows with the columns x*."""
    def moments(part: DataFrame) -> DataFrame:
        # Covariances of the core alone are too small for the whole group; a normal sample's factor corrects it.
        return part.groupBy("group").agg(
            *(F.avg(x).alias(f"m{i}") for i, x in enumerate(_AXES)),
            *((F.covar_pop(_AXES[i], _AXES[j]) * 1.6).alias(f"c{i}_{j}") for i, j in _PAIRS))

    def quartiles(x: str) -> Column:
        return F.percentile_approx(x, [0.25, 0.5, 0.75], 1000).alias(x)

    start = rows.groupBy("group").agg(*(quartiles(x) for x in _AXES)).select(
        "group", *(F.col(x)[1].alias(f"m{i}") for i, x in enumerate(_AXES)),
        *((F.pow((F.col(_AXES[i])[2] - F.col(_AXES[i])[0]) / 1.349, 2) if i == j else F.lit(0.0)).alias(f"c{i}_{j}") for i, j in _PAIRS))
    groups = small_side(_whitened(start).checkpoint(), SENT_GROUPS)
    for _ in range(STEPS):
        near = _distances(rows, groups)
        core = near.groupBy("group").agg(F.percentile_approx("far", CORE, 1000).alias("core")).checkpoint()
        core = near.join(small_side(core, SENT_GROUPS), "group").where("far <= core")
        groups = small_side(_whitened(moments(core)).checkpoint(), SENT_GROUPS)
    return groups


def judge(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Each document's statistics and verdict; all other columns are kept, the text is not.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (too short, or mostly repeated
    words), ``distance`` (squared, from its group's centre) and ``kept``;
    columns of those names are replaced.  A null text has no words and fails.
    Documents without language or source form groups of their own; in a group
    of one or of equal documents all are regular.
    """
    shared_dir(docs.sparkSession)
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance", "kept"]
    own = [c for c in docs.columns if c != text_col and c not in added]
    packed = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in own)).alias("row"), F.col(text_col).alias("text"),
        F.xxhash64(F.to_json(F.struct(F.col(lang_col).alias("a"), F.col(source_col).alias("b")))).alias("group"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    rows = statistics(packed).withColumns(_vector() | {"base_failed": failed}).checkpoint()
    judged = _distances(rows, group_estimates(rows.where("NOT base_failed").select("group", *_AXES)))
    return judged.select(
        "row.*", *added[:6], F.col("far").alias("distance"), (~F.col("base_failed") & (F.coalesce("far", F.lit(0.0)) <= FAR)).alias("kept"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality statistics and verdict."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    return judge(docs).drop("lang", "source")
