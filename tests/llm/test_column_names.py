"""Input columns named like the operators' own, and characters that only look like letters."""

from pyspark.sql import functions as F

from wordtally.llm import language, mixing, repeats


def test_other_columns_may_have_any_name(spark):
    rows = [(1, "a" + "x" * 200, 7, True, "k", 3, 4), (2, "b" + "x" * 200, 8, False, None, 5, 6), (3, "c d", 9, None, "", 0, 0)]
    documents = spark.createDataFrame(
        rows, "doc_id long, text string, runs int, marked boolean, _key string, copies int, cut int")
    found = repeats.without_repeats(documents)
    assert found.columns == documents.columns
    texts = {1: "a", 2: "b", 3: "c d"}
    assert {tuple(r) for r in found.collect()} == {(r[0], texts[r[0]], *r[2:]) for r in rows}

    documents = documents.withColumn("source", F.lit("s"))
    mixed = mixing.mixed_documents(documents, mixing.mix_sources(documents))
    assert {tuple(r) for r in mixed.collect()} == {(*r, "s") for r in rows}


def test_numerals_are_no_letters():
    assert [language.has_letter(t) for t in ("½ ² ①", "12_", "", None, "½ é", "字")] == [False] * 4 + [True] * 2


def test_long_texts_are_learned_from_to_their_end(spark):
    text = "a" * 30_000 + "b" * 30_000
    row = spark.createDataFrame([(text,), ("short",), (None,)], "text string").select(
        language.excerpts(F.col("text")).alias("t")).collect()
    assert row[0]["t"].startswith("a" * 500) and row[0]["t"].endswith("b" * 500)
    assert row[0]["t"].count("b") == row[0]["t"].count("a") == 10_000
    assert [r["t"] for r in row[1:]] == ["short", None]
