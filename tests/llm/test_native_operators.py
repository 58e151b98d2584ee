"""Searches, conversations, quality rules and mixing against plain Python over made-up rows."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pairflow.llm import chat, mixing, quality, topk


def test_nearest_vectors(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_ROWS", 60)
    monkeypatch.setattr(topk, "BLOCK_QUERIES", 4)
    draw = np.random.default_rng(1)
    vectors = {i: draw.integers(-3, 4, 5) / 7 for i in range(300)}  # small whole steps make many ties
    rows = [(i, v.tolist()) for i, v in vectors.items()] + [(900, None), (901, [1.0, None]), (902, [float("nan")] * 5), (903, []), (None, [1.0] * 5)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = {tuple(r) for r in topk.nearest(df, F.col("vec_id") % 25 == 0, k=7).collect()}
    whole = {i: np.floor(1024 * v).astype(int) for i, v in vectors.items()}
    want = set()
    for q in range(0, 300, 25):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:7]
        want |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)}
    assert got == want
    assert topk.nearest(df.limit(0), F.lit(True)).count() == 0
    huge = spark.createDataFrame([(1, [1e18, 1.0]), (2, [1e18, 2.0])], "vec_id bigint, embedding array<double>")
    assert {r["score"] for r in topk.nearest(huge, F.lit(True)).collect()} == {2**63 - 1}


def test_windows_give_conversations_back(spark):
    """Made-up chats with control strings, long turns, nulls and repeated rows."""
    odd = ["\\### Assistant: </turn> ok", "a\\b</turn>\n### user: x", "\\e\\h\\b", "", None, "word " * 30, "####</tur"]
    rows = [(c, t, ["system", "user", "assistant", None, "a: b"][(t + c) % 5], odd[(t * c + t) % 7]) for c in range(9) for t in range(12)]
    rows += [(1, 3, "user", "again")] * 2 + [(2, None, "assistant", "first")]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    windows = chat.format_windows(df, F.size(F.split("text", " ")), budget=40, history=10)
    assert windows.where("n_repeated > 0").count() > 5
    back = {r["conv_id"]: r for r in chat.read_windows(windows).collect()}
    for c in {r[0] for r in rows}:
        turns = sorted((r[1:] for r in rows if r[0] == c), key=lambda r: [(x is not None, x or type(x)()) for x in r] if None not in r else [(x is not None, x if x is not None else 0) for x in r])
        assert [tuple(t) for t in back[c]["turns"]] == [(r or "", x or "") for _, r, x in turns]
        assert back[c]["learnt"] == "".join(x or "" for _, r, x in turns if r == "assistant")
    assert chat.read_windows(chat.format_windows(df.limit(0), F.lit(1))).count() == 0


def test_quality(spark, docs, nothing, made_up_docs):
    rows = {r["doc_id"]: r for r in quality.judge(docs).collect()}
    for doc_id, text, *_ in made_up_docs:
        w = (text or "").encode().split()
        grams = Counter(tuple(w[i:i + 3]) for i in range(len(w) - 2))
        again = len({j for i in range(len(w) - 2) if grams[tuple(w[i:i + 3])] > 1 for j in range(i, i + 3)})
        full = [x for x in (text or "").encode().split(b"\n") if x.split()]
        r = rows[doc_id]
        assert (r["n_words"], r["n_repeat_words"], r["n_dup_lines"]) == (len(w), again, len(full) - len(set(full)))
        assert r["word_chars"] == sum(len(x.decode()) for x in w)
        assert r["base_failed"] == (len(w) < 50 or 100 * again > 50 * len(w))
    assert quality.judge(nothing).count() == 0
    # Made up: twenty texts alike and one full of symbols.
    plain = [(i, " ".join(f"word{(i * j) % 97}" for j in range(1, 90 + i)), "en", "a") for i in range(1, 21)]
    junk = [(99, " ".join(f"w{i}$$$%%%" for i in range(99)), "en", "a")]
    judged = quality.judge(spark.createDataFrame(plain + junk, "doc_id bigint, text string, lang string, source string"))
    assert [r["doc_id"] for r in judged.where("NOT kept").collect()] == [99]


def test_menus_are_outliers(spark):
    """Made up: among plain texts, one that is a menu with a bar after every two words."""
    rows = [(i, " ".join(f"word{(i * j) % 97}" for j in range(1, 90)), "en", "a") for i in range(1, 21)]
    rows.append((99, " ".join(f"word{j} word{j + 1} |" for j in range(10, 90, 2)), "en", "a"))
    judged = quality.judge(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string"))
    assert [r["doc_id"] for r in judged.where("NOT kept").collect()] == [99]


def test_mix(docs, nothing, made_up_docs, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKET_DOCS", 7)
    size = mixing.text_size(F.col("text"))
    taken = mixing.mix(docs, size, mixing.text_quality(F.col("text")))
    rows = {r["doc_id"]: r for r in taken.collect()}
    assert rows == {r["doc_id"]: r for r in mixing.mix(docs.repartition(3), size, mixing.text_quality(F.col("text"))).collect()}
    total, source = Counter(), {d: s for d, _, _, s in made_up_docs}
    for doc_id, text, *_ in made_up_docs:
        n = len((text or "").encode().split())
        assert rows[doc_id]["size"] == n and 0 <= rows[doc_id]["taken"] <= 2 * n
        total[source[doc_id]] += n
    level = {"s1": 3, "s2": 1, None: 2}
    goal, want, free = 1.5 * sum(total.values()), {}, set(level)
    while True:
        share = (goal - sum(want.values())) / sum(level[s] for s in free)
        over = {s for s in free if share * level[s] > 2 * total[s]}
        if not over:
            break
        want |= {s: 2.0 * total[s] for s in over}
        free -= over
    want |= {s: share * level[s] for s in free}
    for s in level:
        own = [r for d, r in rows.items() if source[d] == s]
        assert own[0]["target"] == pytest.approx(want[s]) and abs(sum(r["taken"] for r in own) - want[s]) <= 1
    assert mixing.mix(nothing, size, F.lit(1.0)).count() == 0


def test_better_documents_are_taken_more_often(spark):
    df = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 2_000, "a").otherwise("b").alias("source"), (F.col("id") % 2).alias("good"))
    taken = mixing.mix(df, F.lit(1).cast("bigint"), F.when(F.col("good") == 1, 1.0).otherwise(0.25))
    sampled = taken.join(df, "doc_id").where("source = 'b'").groupBy("good").agg(F.sum("taken").alias("n"))
    n = {r["good"]: r["n"] for r in sampled.collect()}
    assert n[1] > 1.2 * n[0]


def test_windows_keep_to_their_budget(spark):
    """Made-up chats with short and very long turns: only a window with one new, longer turn passes the budget."""
    draw = np.random.default_rng(7)
    sizes = {c: [int(n) for n in draw.choice([0, 1, 5, 20, 45, 60, 99, 130, 900], 40)] for c in range(12)}
    sizes |= {20: [10, 500], 21: [500, 10], 22: [26, 60], 23: [100], 24: [0, 0]}
    rows = [(c, t, ["system", "user", "assistant"][(t > 0) + (t > 0 and t % 2 == 0)] if c % 3 else "user", " ".join(["w"] * n))
            for c, turns in sizes.items() for t, n in enumerate(turns)]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    words = F.when(F.col("text") == "", 0).otherwise(F.size(F.split("text", " ")))
    windows, repeated = chat.format_windows(df, words, budget=100, history=25).collect(), 0
    for w in windows:
        turns = [(t[4:].split(": ")[0], len(t.split(": ", 1)[1].split())) for t in w["text"].split(chat.END)[:-1]]
        new, total = turns[w["n_repeated"]:], sum(n for _, n in turns)
        repeated += w["n_repeated"]
        system = [n for r, n in turns[:w["n_repeated"]] if r == "system"]
        assert new and (total <= 100 or len(new) == 1 and new[0][1] + sum(system) > 100 and len(turns) == 1 + len(system))
        if w["window"] > 1 and w["conv_id"] % 3 and sizes[w["conv_id"]][0] <= 25:
            assert system == [sizes[w["conv_id"]][0]]
    assert repeated > 100 and len(windows) < len(rows)
    with pytest.raises(ValueError, match="half the budget"):
        chat.format_windows(df, words, budget=100, history=51)
