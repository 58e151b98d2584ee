"""Steps of the corpus pipeline over made-up documents."""

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int"


def test_copies_keep_one_whole_text(spark):
    """Twelve made-up copies: the first keeps its lines, the others lose them."""
    text = "first made-up line\nsecond made-up line"
    rows = [(i, text, "en", "a", len(text)) for i in range(5, 17)] + [(1, "another text", "en", "a", 12)]
    cleaned = corpus_pipeline.clean_lines(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert {r["doc_id"]: r["text"] for r in cleaned.collect()} == {1: "another text", 5: text} | dict.fromkeys(range(6, 17), "")


def test_rows_without_an_id_are_judged_one_by_one(spark):
    """Made-up documents without an id or with a repeated one: a bad one takes no other with it, none is multiplied."""
    good = [" ".join(f"{name}{(i * j) % 97}" for j in range(1, 100)) for i, name in enumerate(["word", "term", "name", "noun"], 1)]
    rows = [(None, good[0], "en", "a", 1), (None, good[1], "en", "a", 1), (None, "too short", "en", "a", 1),
            (7, good[2], "en", "a", 1), (7, "short too", "en", "a", 1), (2, good[3], "en", "a", 1), (9, good[3], "en", "a", 1)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert [r[0] for r in corpus_pipeline.numbered(spark, docs).orderBy(corpus_pipeline.ROW).select(corpus_pipeline.ROW).collect()] == list(range(7))
    kept = corpus_pipeline.keep_good(spark, docs, "")
    assert sorted(r["text"] for r in kept.collect()) == sorted([*good, good[3]])
    distinct = corpus_pipeline.keep_distinct(spark, kept, "")
    assert sorted((r["doc_id"] or 0, r["text"]) for r in distinct.collect()) == sorted(zip([0, 0, 7, 2], good))
    mixed = [r["text"] for r in corpus_pipeline.mix_sources(spark, distinct, "").collect()]
    assert set(mixed) <= set(good) and max(mixed.count(t) for t in good) <= 2 and 5 <= len(mixed) <= 7


def test_columns_with_names_of_the_steps(spark):
    """Made-up extra columns named like what the steps add: they are kept, and change no decision; an empty table works too."""
    good = [" ".join(f"{name}{(i * j) % 97}" for j in range(1, 100)) for i, name in enumerate(["word", "term", "name", "noun"], 1)]
    names = ["row_number", "copy", "times", "row", "kept", "gone", "size", "taken", "n_lines", "n_dropped"]
    rows = [(i, t, "en", "a", 1, *["own"] * len(names)) for i, t in enumerate([*good, good[0]])]
    docs = spark.createDataFrame(rows, ", ".join([SCHEMA, *(f"{n} string" for n in names)]))
    for table, texts in ((docs, set(good)), (docs.limit(0), set())):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            table = stage(spark, table, "")
        found = table.collect()
        assert {r["text"] for r in found} == texts and all(r[n] == "own" for r in found for n in names)
    assert corpus_pipeline.encode_texts(spark, table, "").count() == 0
