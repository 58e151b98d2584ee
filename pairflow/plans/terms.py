"""Jobs over terms: what sets keys apart, central terms, word-list coverage and an inverted index.

In the pairs, a term is a piece of ``word`` between white space, lower-cased;
repeated deliveries of a pair count once.  In the documents, a term is a run
of letters of any script, lower-cased.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairflow.sources.tables import read_table
from pairflow.storage import job_dir, run_key, shared_dir

_BLANKS = " \t\n\x0b\x0c\r"


def split_terms(text: Column) -> Column:
    """The terms of a text, in order, as an array."""
    return F.array_remove(F.split(F.lower(text), r"[ \t\n\x0B\f\r]+"), "")


def _texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(pair_id, key, word) of every pair, once."""
    return read_table(spark, tables_dir, "kv_pairs").select("pair_id", "key", "word").distinct()


TERMS_CTE = r"""
texts AS (SELECT DISTINCT pair_id, key, word FROM kv_pairs),
split AS (SELECT pair_id, key, list_filter(regexp_split_to_array(lower(word), '[ \t\n\v\f\r]+'), lambda t: t <> '') AS t FROM texts),
terms AS (SELECT key, unnest(t) AS term FROM split)
"""


def key_terms(spark: SparkSession, tables_dir: str, most: int = 10) -> DataFrame:
    """Per key, the terms that are frequent there and rare among the other keys: (key, rank, term, freq, n_keys, weight).

    The weight is the term's count under the key times ln(keys / keys that
    have the term).
    """
    counts = _texts(spark, tables_dir).select("key", F.explode(split_terms(F.col("word"))).alias("term"))
    counts = counts.groupBy("key", "term").agg(F.count("*").alias("freq"))
    keys = counts.select("key").distinct().agg(F.count("*")).scalar()
    # With freq in use here too, this side and the join below need the same columns and share one shuffle of the counts.
    spread = counts.groupBy("term").agg(F.count_if(F.col("freq") > 0).alias("n_keys"))
    weighed = counts.join(spread, "term").withColumn("weight", F.col("freq") * F.log(keys / F.col("n_keys")))
    rank = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("weight"), "term"))
    return weighed.withColumn("rank", rank).where(F.col("rank") <= most).select("key", "rank", "term", "freq", "n_keys", "weight")


KEY_TERMS_SQL = f"""
WITH {TERMS_CTE},
f AS (SELECT key, term, count(*) AS freq FROM terms GROUP BY 1, 2),
n AS (SELECT term, count(*) AS n_keys FROM f GROUP BY 1),
w AS (SELECT f.*, n_keys, freq * ln((SELECT count(*) FROM (SELECT DISTINCT key FROM f)) / n_keys) AS weight FROM f JOIN n USING (term))
SELECT key, (row_number() OVER (PARTITION BY key ORDER BY weight DESC, term))::INTEGER AS rank, term, freq, n_keys, weight
FROM w QUALIFY rank <= 10
"""


def central_terms(texts: DataFrame, text: str, damping: float = 0.85, tolerance: float = 0.01) -> DataFrame:
    """How central each term is among its neighbours in the texts: (term, n_neighbours, rank).

    ``rank(b) = (1 - damping) / N + damping * sum of rank(a) * w(a, b) / W(a)``
    over the neighbours a of b, where w counts how often two terms stand side
    by side.  As w is symmetric, Chebyshev acceleration of the plain iteration
    takes about a third of its steps; they end when the last change proves
    that every rank lies within ``tolerance`` of the solution.
    """
    shared_dir(texts.sparkSession)
    words = texts.select(split_terms(F.col(text)).alias("t"))
    sides = F.transform(F.slice("t", 1, F.greatest(F.size("t") - 1, F.lit(0))), lambda x, i: F.struct(
        F.least(x, F.get("t", i + 1)).alias("a"), F.greatest(x, F.get("t", i + 1)).alias("b")))
    met = words.select(F.inline(sides)).where("a <> b").groupBy("a", "b").agg(F.count("*").alias("n"))
    links = met.select(F.inline(F.array(F.struct("a", "b", "n"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "n")))).checkpoint()
    by_first = links.repartition("a").persist()  # dealt once for all steps
    terms = links.groupBy("b").agg(F.count("*").alias("n_neighbours"), F.sum("n").alias("total"))
    n_terms, everything = terms.agg(F.count("*"), F.sum("total")).first()
    # The iteration runs on rank / total, where a step shrinks the greatest error by ``damping``.
    state = terms.select("b", "n_neighbours", "total", F.lit(1.0 / (everything or 1)).alias("x"), F.lit(0.0).alias("before"))
    state = state.withColumn("next", F.col("x")).checkpoint()
    omega = 1.0
    while n_terms:
        reached = by_first.join(state.select(F.col("b").alias("a"), "x"), "a").groupBy("b").agg(F.sum(F.col("x") * F.col("n")).alias("got"))
        plain = ((1 - damping) / n_terms + damping * F.col("got")) / F.col("total")
        state = state.drop("next").join(reached, "b").withColumn("next", plain).drop("got").checkpoint()
        change, least = state.agg(F.max(F.abs(F.col("next") - F.col("x"))), F.min("x")).first()
        if change / (1 - damping) <= tolerance / 2 * least:
            break
        state = state.select("b", "n_neighbours", "total", F.col("x").alias("before"),
                             (omega * (F.col("next") - F.col("before")) + F.col("before")).alias("x"), "next")
        omega = 1 / (1 - damping ** 2 * omega / (2 if omega == 1.0 else 4))
    by_first.unpersist()
    return state.select(F.col("b").alias("term"), "n_neighbours", (F.col("next") * F.col("total")).alias("rank"))


def term_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How central each term of the pairs' texts is among its neighbours."""
    return central_terms(_texts(spark, tables_dir), "word")


def word_list_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word list, its different words, those in use, and the share of all term occurrences they cover."""
    terms = _texts(spark, tables_dir).select(F.explode(split_terms(F.col("word"))).alias("term"))
    counts = terms.groupBy("term").agg(F.count("*").alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    word = F.lower(F.btrim("word", F.lit(_BLANKS)))
    # A list without words keeps one row with a null word, which counts for nothing.
    listed = read_table(spark, tables_dir, "word_list").select("source", F.when(word != "", word).alias("term")).distinct()
    return listed.join(counts, "term", "left").groupBy("source").agg(
        F.count("term").alias("n_words"), F.count("n").alias("n_used"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_covered"),
    ).withColumn("coverage", F.col("n_covered") / total)


WORD_LIST_COVERAGE_SQL = rf"""
WITH {TERMS_CTE},
f AS (SELECT term, count(*) AS n FROM terms GROUP BY 1),
w AS (SELECT DISTINCT source, nullif(lower(regexp_replace(word, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g')), '') AS term FROM word_list)
SELECT source, count(w.term) AS n_words, count(n) AS n_used, coalesce(sum(n), 0)::BIGINT AS n_covered,
       coalesce(sum(n), 0)::DOUBLE / (SELECT sum(n) FROM f) AS coverage
FROM w LEFT JOIN f USING (term) GROUP BY source
"""


def _postings(text: Column) -> Column:
    """The different terms of a text as an array of (term, positions), by term."""
    found = F.transform(F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0), lambda t, i: F.struct(F.lower(t).alias("term"), (i + 1).alias("at")))

    def grouped(found: Column) -> Column:
        def starts_term(i: Column) -> Column:
            return ~F.get(found, i)["term"].eqNullSafe(F.get(found, i - 1)["term"])

        def postings(starts: Column) -> Column:
            return F.transform(starts, lambda i, k: F.struct(
                F.get(found, i)["term"].alias("term"),
                F.slice(found, i + 1, F.coalesce(F.get(starts, k + 1), F.size(found)) - i)["at"].alias("positions")))

        return F.get(F.transform(F.array(F.filter(F.transform(found, lambda _, i: i), starts_term)), postings), F.lit(0))

    # As the only element of an array, a sorted text is made once for all its uses.
    return F.get(F.transform(F.array(F.sort_array(found)), grouped), F.lit(0))


def write_index(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write an inverted index of the texts to ``path``: (term, id, freq, positions), replacing an earlier one.

    Files and their row groups hold neighbouring terms, so a lookup by term
    skips all others by their Parquet statistics.
    """
    # Terms are grouped inside each text, so only finished entries are shuffled; those of an id with several rows are merged where they meet.
    entries = docs.select(id_col, F.inline(_postings(F.col(text_col)))).repartitionByRange("term", id_col)
    same = Window.partitionBy("term", id_col).orderBy("positions")  # leaves the rows sorted
    merged = F.collect_list("positions").over(same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    ordered = entries.select("term", id_col, merged.alias("found"), F.row_number().over(same).alias("nth")).where("nth = 1")
    positions = F.when(F.size("found") == 1, F.get("found", F.lit(0))).otherwise(F.sort_array(F.flatten("found")))
    ordered.select("term", id_col, F.size(positions).cast("bigint").alias("freq"), positions.alias("positions")).write.mode("overwrite").parquet(path)


def term_index(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Where each term stands in the documents, written as a table sorted by term and read back."""
    path = path or job_dir(spark, "term_index", run=run_key(tables_dir))
    write_index(read_table(spark, tables_dir, "documents"), path)
    return spark.read.parquet(path)


TERM_INDEX_SQL = r"""
SELECT lower(t) AS term, doc_id, count(*) AS freq, list(i::INTEGER ORDER BY i) AS positions
FROM (SELECT doc_id, unnest(x) AS t, generate_subscripts(x, 1) AS i
      FROM (SELECT doc_id, regexp_extract_all(text, '\p{L}+') AS x FROM documents))
GROUP BY 1, 2
"""
