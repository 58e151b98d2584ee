"""Benchmark passages in made-up texts, against a plain search of every window."""

import random
import re
from collections import defaultdict

import pytest

from pairflow.llm import leaks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def expected(text, items, width=10):
    """(words, hit words, spans, items) of a text, comparing every window with every item."""
    places = [m.span() for m in WORD.finditer(lowered(text))]
    words = [lowered(text)[a:b] for a, b in places]
    at = defaultdict(list)
    for j, w in enumerate(words):
        at[w].append(j)
    hit, found = set(), set()
    for item, item_text in items:
        w = WORD.findall(lowered(item_text))
        for i in range(max(1, len(w) - width + 1) if w else 0):
            part = w[i:i + width]
            for j in at[part[0]]:
                if words[j:j + len(part)] == part:
                    hit |= set(range(j, j + len(part)))
                    found |= {str(item)} - {"None"}
    spans = []
    for i in sorted(hit):
        if i - 1 in hit:
            spans[-1][1] = places[i][1]
        else:
            spans.append(list(places[i]))
    return len(words), len(hit), [tuple(s) for s in spans], sorted(found)


@pytest.fixture(scope="module")
def made_up():
    """Made-up texts and items; passages differ from the items in case, marks and white space."""
    rnd = random.Random(4)
    vocabulary = ["".join(rnd.choices("abcÉß7語", k=rnd.randint(1, 4))) for _ in range(80)]

    def prose(n):
        return "".join(w + rnd.choice([" ", ", ", "\n", "-", " (", "\x00"]) for w in rnd.choices(vocabulary, k=n))

    items = [(i, prose(rnd.randint(10, 30))) for i in range(25)]
    items += [(99, "Made-up short item"), (5, items[4][1]), (None, prose(15)), (30, None), (31, ""), (32, "?!"), (33, "Zürich")]
    texts = [prose(rnd.randint(0, 60)) for _ in range(40)]
    for _, item in items[:27]:
        texts.append("😀" * rnd.randint(0, 3) + prose(9) + re.sub(r"[ ,(]+", " * ", item or "").upper().replace("SS", "ß") + prose(5))
    texts += [None, "", " ", "A MADE UP short  ITEM!", "made up short", "in zürich", "x" * 3000, items[2][1] * 30]
    return texts, items


@pytest.mark.parametrize("most", [1 << 18, 60])
def test_equals_a_search_of_every_window(spark, made_up, monkeypatch, most):
    monkeypatch.setattr(leaks, "PATTERNS_SENT", most)  # the second case takes several passes
    texts, items = made_up
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, items string").repartition(3)
    rows = leaks.find_leaks(docs, spark.createDataFrame(items, "item_id int, text string")).collect()
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], [tuple(s) for s in r["spans"]], r["items"]) for r in rows}
    assert got == {i: expected(t, items) for i, t in enumerate(texts)}
    assert sum(g[1] > 0 for g in got.values()) > 20


def test_empty_tables_and_repeated_ids(spark):
    items = spark.createDataFrame([(1, "made up words of one item")], "item_id int, text string")
    docs = spark.createDataFrame([(None, "made up words of one item"), (None, "other"), (3, "other"), (3, "made up")], "doc_id bigint, text string")
    assert sorted((r[0] or 0, r[1], r[2]) for r in leaks.find_leaks(docs, items).collect()) == [(0, 1, 0), (0, 6, 6), (3, 1, 0), (3, 2, 0)]
    assert leaks.find_leaks(docs.limit(0), items).count() == 0
    assert {r["n_hit"] for r in leaks.find_leaks(docs, items.limit(0)).collect()} == {0}
