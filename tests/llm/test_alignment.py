"""Groups and links between two tokenizers, against the tokenizer libraries and plain Python."""

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from pairflow.llm import alignment

PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTES = {chr(b): b for b in PRINTABLE} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}


@pytest.fixture(scope="module")
def files():
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], f) for f in (alignment.BYTE_FILE, alignment.PIECE_FILE))


@pytest.fixture(scope="module")
def libraries(files):
    a = Tokenizer.from_file(files[0])
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=files[1])


def plain(text, libraries):
    """(ids and byte ranges) of a text under each library, or none."""
    one, two = libraries
    a = one.encode(" " + text, add_special_tokens=False).ids if text else []
    b = two.encode(text) if text else []
    a_bytes = [bytes(BYTES[c] for c in one.id_to_token(i)) for i in a]
    b_bytes = [bytes([int(two.id_to_piece(i)[3:5], 16)]) if two.is_byte(i) else two.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + (text or "")).encode():
        return [], []
    ends = [np.cumsum([len(x) for x in side]).tolist() for side in (a_bytes, b_bytes)]
    return tuple([(i, e - len(x), e) for i, x, e in zip(ids, side, end)] for ids, side, end in zip((a, b), (a_bytes, b_bytes), ends))


def test_cuts_are_the_common_ends():
    draw = np.random.default_rng(1)
    for n in (1, 3, 40, 900, 900, 3000):
        for dense in (2, 40):
            a, b = (np.append(np.unique(draw.integers(0, dense * n, n)), dense * n) for _ in range(2))
            assert a[alignment.shared_cuts(a, b)].tolist() == np.intersect1d(a, b).tolist()


@pytest.mark.parametrize("sent", [1 << 20, 50, 0])
def test_equals_plain_python(spark, made_up_docs, files, libraries, monkeypatch, sent):
    """Made-up texts, also with names of special tokens, a special space and control characters."""
    monkeypatch.setattr(alignment, "PAIRS_SENT", sent)  # with few counts sent, the rest comes from the join
    monkeypatch.setattr(alignment, "ROWS_TOKENS", 700)
    rnd = random.Random(6)
    parts = ["<|endoftext|>", "</s>", "<0x41>", " ", "  ", "\n", "\t", "don't", "the", "é", "語", "😀", "\x00", "\xa0", "\x85", "12", "R", "=="]
    texts = [t for _, t, *_ in made_up_docs] + ["".join(rnd.choices(parts, k=rnd.randint(1, 15))) for _ in range(200)] + ["a▁b", "▁"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, row int").repartition(3)
    aligned = alignment.align(docs, *files)
    sizes = alignment.token_sizes(*files)
    pairs = alignment.count_links(aligned, *sizes).checkpoint()
    got = {r["doc_id"]: r for r in aligned.join(alignment.link_texts(aligned, pairs, *sizes), "row").collect()}
    tokens = {i: plain(t, libraries) for i, t in enumerate(texts)}
    links = {i: [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]] for i, (a, b) in tokens.items()}
    docs_of = Counter(p for of_text in links.values() for p in set(of_text))
    highest = defaultdict(int)
    for (a, _), n in docs_of.items():
        highest[a] = max(highest[a], n)
    for i, (a, b) in tokens.items():
        r = got[i]
        assert (r["a"], r["b"]) == ([x[0] for x in a], [y[0] for y in b])
        groups = []
        for cut in sorted({x[2] for x in a} & {y[2] for y in b}):
            done = groups[-1][2] if groups else 0
            groups.append(([x[0] for x in a if done < x[2] <= cut], [y[0] for y in b if done < y[2] <= cut], cut))
        assert (r["a_sizes"], r["b_sizes"]) == ([len(g[0]) for g in groups], [len(g[1]) for g in groups])
        told = ";".join("|".join(",".join(map(str, side)) for side in g[:2]) for g in groups)
        assert r["digest"] == (sha256(told.encode()).hexdigest() if told else "")
        assert (r["n_links"], r["n_best"], r["count_sum"]) == (
            len(links[i]), sum(docs_of[p] == highest[p[0]] for p in links[i]), sum(docs_of[p] for p in links[i]))
    assert not got[len(texts) - 1]["a"] and len(got) == len(texts)


def test_no_texts(spark, nothing, files):
    aligned = alignment.align(nothing, *files)
    sizes = alignment.token_sizes(*files)
    assert alignment.link_texts(aligned, alignment.count_links(aligned, *sizes), *sizes).count() == 0
