"""Personal data in texts, and the terms that give it away.

Patterns find e-mail and IP addresses, card and phone numbers.  How strongly a
term reveals such an entity is estimated from the texts that hold both: if
knowing the term leaves almost no doubt about the entity, the term is marked
wherever it stands in a text with the entity.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairflow.llm import arrays
from pairflow.sources.tables import read_table
from pairflow.storage import shared_dir

KINDS = ("email", "ip", "card", "phone", "term")
NEAR_WORDS = 5  # on either side of an entity
DOUBT_LEFT = 0.6  # bits that a disclosing term may leave open about its entity
LEAST_TOLD = 2.0  # bits that it must tell
FILTER_SLOTS = 1 << 22

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A dotted number can only begin where its first run of digits does.
_DOTTED = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^ \t-\r]+")


def _emails(text: str):
    at, floor = text.find("@"), 0
    while at >= 0:
        start = floor + len(text[floor:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at) if start < at else None
        floor = domain.end() if domain else at + 1
        if domain:
            yield start, floor
        at = text.find("@", floor)


def _checks(digits: str) -> bool:
    """The Luhn check sum."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def entities(text: str) -> list[tuple[int, int, str]]:
    """All entities of a text as (start, end, kind), in order; code points, end exclusive."""
    found = [(a, b, "email") for a, b in _emails(text)]
    for m in _DOTTED.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            found.append((*m.span(), "ip"))
    for m in _DIGITS.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _checks(digits):
            found.append((*m.span(), "card"))
    for m in _PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((*m.span(), "phone"))
    return sorted(found, key=lambda f: (f[0], KINDS.index(f[2])))


def _lower(text: str) -> str:
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def words_around(text: str, found: list[tuple[int, int, str]]) -> tuple[list[tuple[str, int, int]], set[tuple[str, str]]]:
    """The words (A-Z lower-cased, start, end) of a text that don't touch an entity, and which stand near one (entity, word)."""
    places = [m.span() for m in _WORD.finditer(text)]
    starts, ends = np.array([a for a, _ in places]), np.array([b for _, b in places])
    free, around = np.ones(len(places), bool), []
    for start, end, kind in found:
        first, last = np.searchsorted(ends, start, "right"), np.searchsorted(starts, end)
        free[first:last] = False
        around.append((entity_value(text, start, end, kind), [*range(max(0, first - NEAR_WORDS), first), *range(last, min(len(places), last + NEAR_WORDS))]))
    near = {(value, _lower(text[slice(*places[i])])) for value, at in around for i in at if free[i]}
    return [(_lower(text[a:b]), a, b) for (a, b), ok in zip(places, free) if ok], near


def entity_value(text: str, start: int, end: int, kind: str) -> str:
    return f"{kind}:{_lower(text[start:end])}"


_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])
_PLACED = pa.struct([("term", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
_FOUND = ("spans array<struct<start: int, end: int, kind: string>>, entities array<string>, text bigint, "
          "words array<struct<term: string, start: int, end: int>>, near array<struct<entity: string, term: string>>")
_NEAR = pa.struct([("entity", pa.string()), ("term", pa.string())])


def find_entities(docs: DataFrame) -> DataFrame:
    """Each text of (id, text): its entities' spans and distinct values, a hash of the text, its other words, and which stand near an entity.

    Words are listed only for texts with an entity.
    """

    def run(batches):
        for batch in batches:
            for block in arrays.blocks(batch.column(1)):
                marks = np.flatnonzero((block.data == ord("@")) | ((block.data >= 48) & (block.data <= 57)))
                n = len(block.offsets) - 1
                spans, entity, words, near = ([[]] * n for _ in range(4))
                for i in np.flatnonzero(np.diff(np.searchsorted(marks, block.offsets))):
                    text = block.data[block.offsets[i]:block.offsets[i + 1]].tobytes().decode("utf-8", "replace")
                    if found := entities(text):
                        spans[i] = [{"start": a, "end": b, "kind": k} for a, b, k in found]
                        entity[i] = sorted({entity_value(text, *f) for f in found})
                        placed, close = words_around(text, found)
                        words[i] = [{"term": w, "start": a, "end": b} for w, a, b in placed]
                        near[i] = [{"entity": e, "term": w} for e, w in sorted(close)]
                text = arrays.hashes(block.data, block.offsets[:-1], block.offsets[1:]).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, n), pa.array(spans, pa.list_(_SPAN)), pa.array(entity, pa.list_(pa.string())),
                    pa.array(text), pa.array(words, pa.list_(_PLACED)), pa.array(near, pa.list_(_NEAR))],
                    names=["id", "spans", "entities", "text", "words", "near"])

    return docs.mapInArrow(run, f"id bigint, {_FOUND}")


def document_counts(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Rows (term, docs): in how many of all texts each of ``terms`` (term) is a word, A-Z lower-cased.

    A filter of fixed size keeps words that are none of the terms from being shuffled.
    """
    slots = np.zeros(FILTER_SLOTS, bool)

    def place(batches):
        for batch in batches:
            for block in arrays.blocks(batch.column(0)):
                key = arrays.hashes(block.data, block.offsets[:-1], block.offsets[1:]) % np.uint64(FILTER_SLOTS)
                yield pa.RecordBatch.from_arrays([pa.array(key.astype(np.int32))], names=["slot"])

    for row in terms.mapInArrow(place, "slot int").distinct().toLocalIterator():
        slots[row[0]] = True
    sent = texts.sparkSession.sparkContext.broadcast(slots)

    def count(batches):
        for batch in batches:
            for block in arrays.blocks(batch.column(0)):
                data = arrays.lower_ascii(block.data)
                w = arrays.words(block)
                hit = np.flatnonzero(sent.value[arrays.hashes(data, w.starts, w.ends) % np.uint64(FILTER_SLOTS)])
                owner = np.searchsorted(w.bounds, hit, "right") - 1
                key, first, number = np.unique(
                    arrays.hashes(data, w.starts[hit], w.ends[hit]), return_index=True, return_inverse=True)
                once = np.unique(owner * max(len(key), 1) + number) % max(len(key), 1)  # each word once a text
                at = hit[first]
                yield pa.RecordBatch.from_arrays([
                    arrays.slices(data, w.starts[at], w.ends[at], pa.string()), pa.array(np.bincount(once, minlength=len(key)))],
                    names=["term", "docs"])

    rows = texts.mapInArrow(count, "term string, docs bigint").groupBy("term").agg(F.sum("docs").alias("docs"))
    return rows.join(terms, "term", "left_semi")


def disclosing_terms(found: DataFrame, texts: DataFrame) -> DataFrame:
    """Rows (entity, term): the terms that reveal an entity, by how the corpus uses them.

    With a term in w rows, d of them with the entity in n different texts, the
    entity's probability given the term is estimated as d / w * n / (n + 1), so
    copies of a text are no further evidence.  A term that stands near the
    entity in each of its texts has one text more to its credit; for any other
    term a single text, all of whose words meet the entity once, is not enough.
    ``found`` comes, stored, from ``find_entities`` with a ``row`` number.
    """
    share = 2 ** -DOUBT_LEFT
    held = found.select("row", "text", F.explode("entities").alias("entity"))
    of_entity = held.groupBy("entity").agg(F.count("*").alias("entity_docs"), F.count_distinct("text").alias("texts"))
    close = found.select("text", F.explode("near").alias("n")).select("text", "n.*").distinct().groupBy("entity", "term").agg(
        F.count("*").alias("near")).join(of_entity, "entity").where("near = texts").select("entity", "term", F.lit(1).alias("near"))
    words = found.select("row", "text", F.explode(F.array_distinct(F.transform("words", lambda w: w["term"]))).alias("term"))
    repeated = words.groupBy("term").agg(F.min("text").alias("a"), F.max("text").alias("b")).where("a < b").select("term")
    counts = document_counts(texts, repeated.union(close.select("term")).distinct().checkpoint()).checkpoint()
    # A term in far more texts than the entity can't reveal it, so common words meet only common entities.
    fitting = F.col("docs") * share <= F.col("entity_docs")
    met = held.join(of_entity.drop("texts"), "entity").join(words.drop("text").join(counts, "term"), "row").where(fitting)
    met = met.groupBy("entity", "term", "entity_docs", "docs", "text").agg(F.count("*").alias("rows"))
    met = met.groupBy("entity", "term", "entity_docs", "docs").agg(F.sum("rows").alias("rows"), F.count("*").alias("n"))
    n = F.col("n") + F.coalesce("near", F.lit(0))
    likely = F.col("rows") / F.col("docs") * n / (n + 1)
    told = F.log2(likely) + F.log2(F.lit(found.count()) / F.col("entity_docs"))
    return met.join(close, ["entity", "term"], "left").where((likely >= share) & (told >= LEAST_TOLD)).select("entity", "term")


def find_private(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's private spans: the id (bigint) and ``spans`` array<struct<start, end, kind>> in order.

    Kinds are those of ``KINDS``; ``term`` marks disclosing terms, all others
    are entities.  A null or empty text has none.  Other columns are not
    carried; every row is judged for itself, also with a repeated id.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    found = find_entities(texts).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    told = disclosing_terms(found, texts.select("text"))
    held = found.select("row", F.explode("entities").alias("entity")).join(told, "entity").select("row", "term").distinct()
    words = found.select("row", F.explode("words").alias("w")).select("row", "w.*")
    extra = words.join(held, ["row", "term"]).groupBy("row").agg(
        F.collect_set(F.struct("start", "end", F.lit("term").alias("kind"))).alias("terms"))
    order = F.create_map(*(F.lit(x) for i, k in enumerate(KINDS) for x in (k, i)))
    spans = F.transform(
        F.sort_array(F.transform(
            F.concat("spans", F.coalesce("terms", F.array().cast("array<struct<start: int, end: int, kind: string>>"))),
            lambda s: F.struct(s["start"], order[s["kind"]], s["end"], s["kind"]))),
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return found.join(extra, "row", "left").select(F.col("id").alias(id_col), spans.alias("spans"))


def redact(text: str, spans: list[tuple[int, int, str]]) -> str:
    """``text`` with every (start, end, kind) generalised to its kind in brackets; overlapping spans become one."""
    out, done = [], 0
    for start, end, kind in sorted(spans):
        if start >= done:
            out += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def redact_private(docs: DataFrame, spans: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the private spans of each text generalised; ``spans`` comes from ``find_private``."""
    replace = F.udf(lambda text, found: text if text is None or not found else redact(text, found), "string", useArrow=True)
    marked = spans.groupBy(F.col(id_col).alias("\0id")).agg(F.first("spans").alias("\0spans"))
    joined = docs.join(marked, F.col(id_col) == F.col("\0id"), "left")
    return joined.withColumn(text_col, replace(text_col, F.col("\0spans"))).drop("\0id", "\0spans")


def document_privacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's personal data: counts per kind, a digest of the entities and all spans."""
    found = find_private(read_table(spark, tables_dir, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select(
        "doc_id",
        *(counted(kind) for kind in KINDS[:4]),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
