import random

import pytest

WHITE_SPACE = b" \t\n\x0b\x0c\r"


@pytest.fixture(scope="session")
def made_up_docs():
    """Made-up documents: copies, near copies, shared passages and lines, odd texts, nulls. (doc_id, text, lang, source)"""
    rnd = random.Random(5)
    vocabulary = ["".join(rnd.choices("abcdeéß", k=rnd.randint(1, 7))) for _ in range(600)]

    def prose(n):
        return "".join(w + rnd.choice([" ", " ", " ", "  ", "\n", " \t"]) for w in rnd.choices(vocabulary, k=n))

    passage, line = prose(40), "Made up notice, All rights reserved"
    texts = [prose(rnd.randint(1, 200)) for _ in range(120)]
    base = texts[3] = prose(150)
    for i in range(12):  # near copies, each of the one before
        words = base.split(" ")
        words[rnd.randrange(len(words))] = "changed" + str(i)
        base = " ".join(words)
        texts.append(base)
    texts += [texts[5]] * 4 + [prose(30) + passage + prose(20) for _ in range(5)]
    texts += [prose(60) + f"\n  {line.upper() if i % 2 else line}\t\n" + prose(10) for i in range(14)]
    texts += [None, "", " \n\t ", "x", "one two three", "the " * 300, "a" * 5000, "\x1f\xa0 odd spaces 😀 " * 5, "\n\n\n"]
    rnd.shuffle(texts)
    langs = ["en", "de", None]
    return [(i * 3, t, langs[i % 3], [None, "s1", "s1", "s2"][i % 4]) for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, made_up_docs):
    """The made-up documents with an extra column that clashes with a result's name."""
    schema = "doc_id bigint, text string, lang string, source string, n_words string"
    return spark.createDataFrame([(*r, "kept") for r in made_up_docs], schema).repartition(5)


@pytest.fixture(scope="session")
def nothing(docs):
    return docs.limit(0)
