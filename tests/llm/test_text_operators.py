"""Operators on texts against plain Python over made-up documents."""

import os
import random
import zlib
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from pairflow.llm import arrays, bpe, brown, lines, neardup, passages, privacy
from pairflow.llm.components import components

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def words(text):
    return (text or "").encode().split()


@pytest.fixture(scope="module")
def ranks():
    return bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE))


def test_tokens_equal_the_pattern_based_encoder(ranks):
    plain = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rnd = random.Random(3)
    parts = ["'", "s", "t", "re", "ve", "ll", "d", " ", "  ", "\n", "a", "é", "1", "½", "$", "''", "語", "😀", "R", "\xa0", "\x1c"]
    texts = ["".join(rnd.choices(parts, k=rnd.randint(0, 14))) for _ in range(4000)]
    texts += ["=" * 700, "ab" * 300, " " * 70 + "x", None, ""]
    encoder, got = bpe.Encoder(bpe.build_tables(ranks)), []
    for block in arrays.blocks(pa.array(texts), limit=3000):
        ids, counts = encoder.encode(block)
        got += [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])]
    assert got == [plain.encode_ordinary(t or "") for t in texts]


def test_round_trip_and_offsets(docs, nothing, made_up_docs, ranks):
    rows = {r["doc_id"]: r for r in bpe.decode(bpe.encode(docs, ranks), ranks).collect()}
    for doc_id, text, *_ in made_up_docs:
        r = rows[doc_id]
        assert bytes(r["decoded"]) == (text or "").encode()
        assert r["offsets"] == sorted(r["offsets"]) and len(r["ids"]) == len(r["offsets"])
        assert (r["offsets"] or [0])[-1] == len((text or "").encode())
    assert bpe.encode(nothing, ranks).count() == 0


def test_class_model(docs, nothing, made_up_docs):
    train = [t for i, t, *_ in made_up_docs if zlib.crc32(str(i).encode()) % 7 != 2]
    counts = Counter(w for t in train for w in [*(t or "").encode().lower().split(), None])
    model, table = brown.fit(docs.where(~brown.is_held_out()).select("text"))
    total = sum(counts.values())
    assert (model.tokens, model.distinct) == (total, len(counts))
    rows = {r["doc_id"]: r for r in brown.score(docs, model, table).collect()}
    for doc_id, text, *_ in made_up_docs:
        seen = [counts[w] for w in [*(text or "").encode().lower().split(), None]]
        assert rows[doc_id]["n_tokens"] == len(seen) and rows[doc_id]["n_known"] == sum(c > 0 for c in seen)
        assert rows[doc_id]["base_score"] == pytest.approx(sum(log10((c + 1) / (total + len(counts) + 1)) for c in seen))
    # After any class, the classes' probabilities sum to one.
    assert np.allclose((10 ** model.transition).sum(axis=1), 1, atol=0.01)
    empty, none = brown.fit(nothing.select("text"))
    assert brown.score(docs, empty, none).where("score < 0").count() == len(made_up_docs)


def test_class_model_equals_a_plain_one(docs, made_up_docs, monkeypatch):
    """Every word has its class, and scores follow from plain counts, however few words tasks hold."""
    monkeypatch.setattr(brown, "FREQUENT_WORDS", 40)
    monkeypatch.setattr(brown, "CLUSTERED_WORDS", 20)

    def hashed(text):
        word, ending, _ = brown._tokens(next(iter(arrays.blocks(pa.array([text], pa.string())))))
        return list(zip(word.view(np.int64).tolist(), ending.tolist()))

    texts = {i: hashed(t) for i, t, *_ in made_up_docs}
    train = [t for i, t in texts.items() if zlib.crc32(str(i).encode()) % 7 != 2]
    model, table = brown.fit(docs.where(~brown.is_held_out()).select("text"))
    assert len(model.known.frequent) <= 40
    counts = Counter(w for t in train for w, _ in t)
    kinds = {r["word"]: r["kind"] for r in table.collect()}
    assert {r["word"]: r["n"] for r in table.collect()} == counts

    def classes(text):
        return [0] + [kinds.get(w, model.known.endings[e]) for w, e in text]

    pairs = Counter(p for t in train for p in zip(classes(t), classes(t)[1:]))
    after = Counter(a for a, _ in pairs.elements())
    total, size, members = sum(counts.values()), Counter(), Counter(kinds.values())
    for w, n in counts.items():
        size[kinds[w]] += n

    def likely(a, b):
        single = (size[b] + 1) / (total + brown.CLASSES)
        share = brown.UNIGRAM_SHARE
        return (1 - share) * pairs[a, b] / after[a] + share * single if after[a] else single

    scores = {r["doc_id"]: r["score"] for r in brown.score(docs, model, table).collect()}
    for i, text in texts.items():
        kind = classes(text)
        expected = sum(log10(likely(a, b) * (counts[w] + 1) / (size[b] + members[b] + 1))
                       for a, b, (w, _) in zip(kind, kind[1:], text))
        assert scores[i] == pytest.approx(expected)


def test_a_word_joins_the_class_with_its_neighbours():
    joint = np.array([[0, 5, 5, 0], [5, 0, 90, 10], [5, 90, 0, 10], [0, 10, 10, 0]])
    # Both words stand in class 3; the first is always before and after class 2, the second class 1.
    owner, slot, times = np.array([0, 0, 1, 1]), np.array([2, 6, 1, 5]), np.array([4, 4, 4, 4])
    assert brown.best_classes(joint, np.array([3, 3]), owner, slot, times).tolist() == [1, 2]


def test_classes_separate_alternating_words():
    """Two groups of words that always alternate end up in different classes."""
    pairs = np.zeros((21, 21), int)
    draw = np.random.default_rng(2)
    pairs[1:11, 11:], pairs[11:, 1:11] = draw.integers(1, 30, (2, 10, 10))
    found = brown.exchange(pairs, classes=3)
    assert len(set(found[1:11])) == len(set(found[11:])) == 1 and found[1] != found[11]


def test_repeated_passages(docs, nothing, made_up_docs):
    first = {}
    for doc_id, text, *_ in made_up_docs:
        w = words(text)
        for i in range(len(w) - 12):
            first.setdefault(tuple(w[i:i + 13]), doc_id)
    rows = {r["doc_id"]: r for r in passages.drop_repeated_passages(docs).collect()}
    removed = 0
    for doc_id, text, *_ in made_up_docs:
        w = words(text)
        gone = {j for i in range(len(w) - 12) if first[tuple(w[i:i + 13])] < doc_id for j in range(i, i + 13)}
        removed += len(gone)
        left = b" ".join(x for i, x in enumerate(w) if i not in gone).decode()
        assert tuple(rows[doc_id]) == (doc_id, left, len(w), len(gone))
    assert removed > 1000 and passages.drop_repeated_passages(nothing).count() == 0


def test_passages_of_texts_without_an_id(spark):
    """Made-up texts without an id or with a repeated one: only those that repeat an earlier text lose words."""
    first, other, third, fourth = (" ".join(f"{c}{i}" for i in range(20)) for c in "abcd")
    rows = [(1, first), (None, first), (None, other), (None, "x " * 30 + first), (5, third), (5, first), (5, fourth)]
    got = passages.drop_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["n_words"], r["n_removed"]) for r in got) == [
        (0, 20, 0), (0, 20, 20), (0, 50, 20), (1, 20, 0), (5, 20, 0), (5, 20, 0), (5, 20, 20)]


def test_repeated_lines(docs, nothing, made_up_docs):
    def key(line):
        return line.strip(arrays.WHITE_SPACE).lower()

    held = Counter(k for _, t, *_ in made_up_docs for k in {key(x) for x in (t or "").encode().split(b"\n")} if k)
    got = {r["doc_id"]: r for r in lines.drop_repeated_lines(docs).collect()}
    for doc_id, text, *_ in made_up_docs:
        before = (text or "").encode().split(b"\n")
        after = [x for x in before if held[key(x)] < 10]
        r = got[doc_id]
        assert (r["n_lines"], r["n_dropped"]) == (len(before), len(before) - len(after)) and r["n_words"] == "kept"
        assert r["text"] == (None if text is None else b"\n".join(after).decode())
    assert sum(r["n_dropped"] for r in got.values()) >= 14 and lines.drop_repeated_lines(nothing).count() == 0


def _groups(rows, width):
    sets, parent = {}, {}
    for doc_id, text, *_ in rows:
        w = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()
        parent[doc_id] = doc_id
        for other, s in sets.items():
            if s and 100 * len(s & sets[doc_id]) >= 80 * len(s | sets[doc_id]):
                low, high = sorted((parent[other], parent[doc_id]))
                parent = {k: low if p == high else p for k, p in parent.items()}
    return {k: (len(sets[k]), p, k == p) for k, p in parent.items()}


def test_near_duplicates(docs, nothing, made_up_docs, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK_DOCS", 5)  # compares the made-up groups in pairs of blocks
    for width in (4, 5):
        got = {r[0]: tuple(r)[1:] for r in neardup.near_duplicates(docs, width).collect()}
        assert got == _groups(made_up_docs, width)
    assert neardup.near_duplicates(nothing).count() == 0


def test_large_node_of_near_copies(spark):
    """Made-up near copies that meet in every node, which is read in stretches of a few rows."""
    rnd = random.Random(9)
    base = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join(w if rnd.random() > 0.01 else f"x{rnd.random()}" for w in base)) for i in range(500)]
    rows += [(i, " ".join(f"y{rnd.random()}" for _ in range(50))) for i in range(500, 600)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 40)
    try:
        marked = neardup.signatures(spark.createDataFrame(rows, "id bigint, text string"), 5)
        found = components(neardup.candidates(marked.select("id", "sketch", "nodes"), 0.8, held_rows=64)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {tuple(r) for r in found} == {(i, 0) for i in range(500)}


def test_entities():
    """Made-up personal data: the card number is a well-known test number."""
    text = "a.b+c@x-1.example.org, @no.example 1.2.3.4.5 300.1.1.1, 4111-1111 1111 1111, 4111111111111112, +1 (555) 010-9999 +12"
    assert [(k, text[a:b]) for a, b, k in privacy.entities(text)] == [
        ("email", "a.b+c@x-1.example.org"), ("ip", "1.2.3.4"), ("card", "4111-1111 1111 1111"), ("phone", "+1 (555) 010-9999")]


def test_disclosing_terms(spark):
    """A made-up name that always stands by one address is marked there; common words and clean texts aren't."""
    rows = [(i, f"{'xyz'[i % 3]}{i} wrote to Quux at quux@example.com about word{i}", ) for i in range(6)]
    rows += [(i, f"others wrote to friends about word{i % 9} at length") for i in range(6, 80)] + [(90, None), (91, "")]
    found = privacy.find_private(spark.createDataFrame(rows, "doc_id bigint, text string"))
    got = {r["doc_id"]: [dict(rows)[r["doc_id"]][s["start"]:s["end"]] for s in r["spans"]] for r in found.collect()}
    assert all(got[i] == ["Quux", "quux@example.com"] for i in range(6))
    assert not any(got[i] for i in got if i >= 6) and len(got) == len(rows)
    clean = privacy.redact_private(spark.createDataFrame(rows, "doc_id bigint, text string"), found)
    assert clean.where("doc_id = 1").first()["text"] == "y1 wrote to [term] at [email] about word1"


def test_disclosing_terms_equal_plain_counts(spark):
    """Made-up contacts; all texts are counted whole, copies add no evidence, and the batch size doesn't matter."""
    rnd = random.Random(8)
    contacts = [(f"Person{i}", f"person{i}@example.org") for i in range(12)]
    texts = []
    for i in range(150):
        words = [f"w{min(rnd.randrange(60), rnd.randrange(60))}" for _ in range(30)]
        for name, address in rnd.sample(contacts, rnd.choice([0, 0, 1, 2])):
            words[0:0] = [name] * (rnd.random() < 0.9)
            words.append(address)
        texts += [" ".join(words)] * rnd.choice([1, 1, 1, 4])
    texts += [None, "", "only once at lonely@example.org"] + ["copied thrice of copied@example.org"] * 3
    parts = [({w for w in (t or "").lower().split()}, t) for t in texts]

    def near(words, address, term):
        return any(term in words[max(0, i - 5):i + 6] for i, w in enumerate(words) if w == address)

    expected = set()
    for address in {w for words, _ in parts for w in words if "@" in w}:
        held = [p for p in parts if address in p[0]]
        for term in {w for words, _ in held for w in words if "@" not in w}:
            both, n = [t for words, t in held if term in words], sum(term in words for words, _ in parts)
            texts_with = len(set(both)) + all(near(t.lower().split(), address, term) for _, t in held)
            likely = len(both) / n * texts_with / (texts_with + 1)
            if likely >= 2 ** -privacy.DOUBT_LEFT and np.log2(likely * len(parts) / len(held)) >= privacy.LEAST_TOLD:
                expected.add((f"email:{address}", term))
    docs = spark.createDataFrame([(i % 7, t) for i, t in enumerate(texts)], "id bigint, text string").repartition(3)
    for size in (10_000, 9):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
        try:
            found = privacy.find_entities(docs).withColumn("row", F.monotonically_increasing_id()).checkpoint()
            assert {tuple(r) for r in privacy.disclosing_terms(found, docs.select("text")).collect()} == expected
        finally:
            spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len({e for e, _ in expected}) > 6 and ("email:lonely@example.org", "once") in expected
    assert privacy.find_private(docs.limit(0), "id").count() == 0
