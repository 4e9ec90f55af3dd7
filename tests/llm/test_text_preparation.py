"""Text preparation jobs on small made-up rows, odd ones included, against plain versions."""

from __future__ import annotations

import json
import os
import random

import numpy as np
import plain
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from wordtally.llm import language, mixing, packing, pages, quality, repeats, search, similar, toxicity, vectors

DOCS = "doc_id long, text string, source string, root string"
#: Null, empty, blank, short, repeated and very long texts.
ODD = [None, "", " \n\t", "one", "one", "Four words are few", "FOUR words are few", "ß " * 9000, "x" * 5000]


def words(rng: random.Random, count: int) -> list[str]:
    return [f"w{rng.randrange(200)}" for _ in range(count)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Near copies, a passage that many short texts share, and odd rows; all made up for the test."""
    rng = random.Random(5)
    base, passage = words(rng, 100), words(rng, 45)
    rows = [words(rng, rng.randrange(12)) + passage + words(rng, rng.randrange(12)) for _ in range(60)]
    for _ in range(40):
        copy = list(base)
        for _ in range(rng.randrange(6)):
            copy[rng.randrange(100)] = "other"
        rows.append(copy)
    return [" ".join(r) for r in rows] + ODD


@pytest.fixture(scope="module")
def documents(spark, texts):
    # The column root clashes with one that the jobs use inside.
    return spark.createDataFrame([(i, t, [None, "b", "a"][i % 3], "x") for i, t in enumerate(texts)], DOCS)


def rows_of(frame, *columns) -> set[tuple]:
    return {tuple(r) for r in frame.select(*columns).collect()}


def test_groups_equal_those_of_all_pairs(documents, texts):
    found = similar.similar_documents(documents)
    assert rows_of(found, "doc_id", "n_shingles", "component_id") == plain.shingle_groups(list(enumerate(texts)))


def test_one_document_of_each_group_stays(documents, texts):
    kept = {r["doc_id"] for r in similar.one_of_each_group(documents).collect()}
    assert kept == {c for _, _, c in plain.shingle_groups(list(enumerate(texts)))}


def test_removed_passages_equal_those_of_all_strings(spark, tmp_path, texts):
    rows = list(enumerate(texts))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = repeats.documents_without_repeats(spark, str(tmp_path))
    assert rows_of(found, "*") == plain.without_repeats(rows)


def test_cut_texts_keep_whole_characters_and_nulls(spark):
    long = "é" * 150
    rows = [(1, "a" + long), (2, "b" + long), (3, None)]
    found = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert rows_of(found, "*") == {(1, "a"), (2, "b"), (3, None)}


def test_mix_meets_targets(documents, texts):
    mix = mixing.mix_sources(documents).collect()
    sizes = {}
    for i, t in enumerate(texts):
        sizes[[None, "b", "a"][i % 3]] = sizes.get([None, "b", "a"][i % 3], 0) + len(plain.words(t))
    targets = plain.source_targets(sizes)
    for source, size in sizes.items():
        some = [r for r in mix if r["source"] == source]
        assert {r["source_size"] for r in some} == {size}
        assert some[0]["target"] == pytest.approx(targets[source])
        assert sum(r["taken"] for r in some) == pytest.approx(targets[source], abs=2)
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in mix)
    assert sorted(r["doc_id"] for r in mix) == list(range(len(texts)))
    assert sorted(map(tuple, mixing.mix_sources(documents).collect()), key=str) == sorted(map(tuple, mix), key=str)


def test_mixed_texts_have_the_words_taken(documents):
    mix = mixing.mix_sources(documents).checkpoint()
    taken = {r["doc_id"]: r["taken"] for r in mix.collect() if r["taken"]}
    found = {}
    for row in mixing.mixed_documents(documents, mix).collect():
        found[row["doc_id"]] = found.get(row["doc_id"], 0) + len(plain.words(row["text"]))
    assert found == taken


@pytest.fixture(scope="module")
def vocabulary(tmp_path_factory) -> str:
    """A byte vocabulary without merges, so that a text has one token per byte outside white space."""
    letters = {c: i for i, c in enumerate(sorted(pre_tokenizers.ByteLevel.alphabet()), 2)}
    tokenizer = Tokenizer(models.BPE(letters, []))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    file = tmp_path_factory.mktemp("vocabulary") / "bytes.json"
    tokenizer.save(str(file))
    assert json.loads(file.read_text())["model"]["type"] == "BPE"
    return str(file)


def test_pieces_join_to_the_document(documents, texts, vocabulary):
    pieces = packing.pack_documents(documents, vocabulary, window=256).collect()
    assert len({p["sequence_id"] for p in pieces}) == len(pieces)
    assert all(p["length"] & (p["length"] - 1) == 0 and p["length"] <= 256 and p["offset"] == 0 for p in pieces)
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(p["ids"] for p in own), "<u4")
        assert [p["start"] for p in own] == [sum(q["length"] for q in own[:k]) for k in range(len(own))]
        assert len(ids) == own[0]["doc_tokens"] == len("".join((text or "").split()).encode()) + 1
        assert ids[-1] == 1


def test_token_ids_equal_plain_encoding(spark, data_root):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").limit(300).collect()]
    # Made-up texts with special tokens and unusual white space.
    odd = ["a <|endoftext|> b", "x<|endoftext|>y", "\ttab\x0b\x0c z ", "a\u3000b\u00a0", "İstanbul ½ ²", "", " ", None]
    rows += [(-i, text) for i, text in enumerate(odd, 1)]
    pieces = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), file).orderBy("doc_id", "start").collect()
    found = {}
    for p in pieces:
        found[p["doc_id"]] = found.get(p["doc_id"], b"") + p["ids"]
    plain = Tokenizer.from_file(file)
    for key, text in rows:
        assert np.frombuffer(found[key], "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids + [1]


@pytest.fixture(scope="module")
def vector_rows() -> list[tuple]:
    rng = np.random.default_rng(3)
    base = rng.normal(size=(12, 24))
    rows = [(base[i % 12] + rng.normal(size=24) * 0.05 * (i % 4)).tolist() for i in range(150)]
    rows += [rows[0], None, [0.0] * 24, [float("nan")] * 24, [None] * 24, [float("inf")] + [1.0] * 23]
    return [(i, v, None if i % 40 == 39 else i % 12 % 2) for i, v in enumerate(rows)]


def test_nearest_equals_scoring_all(spark, vector_rows):
    frame = spark.createDataFrame(vector_rows, "vec_id long, embedding array<double>, label long")
    found = search.nearest(frame.where("vec_id % 10 = 0"), frame)
    assert rows_of(found, "*") == plain.nearest(list(range(0, 156, 10)), {i: v for i, v, _ in vector_rows})


def test_vector_groups_equal_those_of_all_pairs(spark, vector_rows):
    frame = spark.createDataFrame(vector_rows, "vec_id long, embedding array<double>, label long")
    assert rows_of(vectors.similar_vectors(frame), "*") == plain.vector_groups({i: (v, k) for i, v, k in vector_rows})


def test_article_comes_without_the_rest(spark):
    # Pages made up for the test.
    article = ["A title of the day", "First part & more of it.", "Second part, with a link inside."]
    page = (
        "<html><head><title>x</title><script>var a='<p>no</p>'</script></head><body><nav><ul><li><a href='/'>Home</a></li></ul></nav>"
        "<article><h1>A title of the day</h1><p>First   part &amp; more\nof it.</p><p>Second part, with a <a href='/'>link</a> inside.</p></article>"
        "<div class='comments'><p>Nice one</p></div><footer>All rights reserved</footer></body></html>")
    frame = spark.createDataFrame([(1, page, "u"), (2, None, "u"), (3, "", None), (4, "<p>", None)], "page_id long, html string, text string")
    found = {r["page_id"]: r["text"] for r in pages.extract_text(frame, made_up=1500, rounds=200).collect()}
    assert found == {1: "\n".join(article), 2: "", 3: "", 4: ""}


@pytest.mark.parametrize("head", [
    "<head><title>x</title><script>var a='<p>no</p>'</script><body>", "<head><meta charset='utf-8'><title>x</title>",
    "<head><title>x</title></head><body>", "<head><title>x</head><body>", "<head><title>How <body> works</title><body>",
])
def test_page_is_read_whatever_ends_its_head(head):
    found = pages.blocks(f"<html>{head}<header>Top</header><p>Some text</p>")
    assert [text for text, _ in found] == ["Top", "Some text"]
    assert all("head" not in path for _, path in found)


def test_deep_blocks_are_told_apart(spark):
    # A page made up for the test.
    article = "<article>" + "<div><section>" * 6 + "<p>Deep part of it.</p>" + "</section></div>" * 6 + "<p>Flat part of it.</p></article>"
    replies = "<section class='comments'>" + "<ol><li><div><p>Nice one indeed</p>" * 5 + "</div></li></ol>" * 5 + "</section>"
    page = f"<html><body>{article}{replies}</body></html>"
    paths = {text: path for text, path in pages.blocks(page)}
    assert "article" in paths["Deep part of it."] and ".comments" in paths["Nice one indeed"]
    frame = spark.createDataFrame([(1, page)], "page_id long, html string")
    assert pages.extract_text(frame, made_up=1500, rounds=200).first()["text"] == "Deep part of it.\nFlat part of it."


def test_parts_without_a_name_are_known_by_their_words(spark):
    # Pages made up for the test; the last ones name no part, and put the notice on either side.
    rng = random.Random(6)
    some = lambda letter: " ".join(f"{letter}{rng.randrange(40)}" for _ in range(14))
    rows = []
    for i in range(80):
        story, notice = [some("story") for _ in range(4)], [some("cookie") for _ in range(2)]
        parts = ["<div{}>" + "".join(f"<p>{t}</p>" for t in texts) + "</div>" for texts in (story, notice)]
        names = ("", "") if i >= 60 else (" class='article'", " class='cookie'")
        parts = [p.format(n) for p, n in zip(parts, names, strict=True)]
        rows.append((i, f"<html><body>{''.join(parts[:: 1 if i % 2 else -1])}</body></html>", "\n".join(story)))
    frame = spark.createDataFrame(rows, "page_id long, html string, story string")
    found = pages.extract_text(frame).where("page_id >= 60").collect()
    lines = [line for r in found for line in r["text"].split("\n")]
    assert not any("cookie" in line for line in lines)
    assert len(lines) >= 0.95 * sum(len(r["story"].split("\n")) for r in found)


def test_toxic_sentence_is_found(spark):
    rng = random.Random(1)
    sentences = lambda n: [" ".join(words(rng, 6)) + "." for _ in range(n)]
    rows = []
    for i in range(300):
        text = sentences(5)
        if i % 3 == 0:
            text[i % 5] = f"You vilefool {text[i % 5]}"  # a made-up insult
        rows.append((i, " ".join(text), int(i % 3 == 0)))
    frame = spark.createDataFrame([*rows, (300, None, None), (301, "", 1)], "doc_id long, text string, toxic int")
    found = toxicity.score_toxicity(frame, frame.where("doc_id < 200")).where("doc_id >= 200").collect()
    assert all((r["score"] >= 0.5) == (r["toxic"] == 1) for r in found if r["doc_id"] < 300)
    assert all(r["score"] < 0.5 for r in found if r["doc_id"] >= 300)
    for r in found:
        for s in r["sentences"]:
            assert b"vilefool" in r["text"].encode()[s["start"] : s["end"]]


def test_languages_of_unseen_texts(spark):
    rng = random.Random(2)
    parts = {"aa": ["the", "and", "tion", "ing"], "bb": ["ößt", "sch", "ung", "ein"]}  # made-up languages
    text = lambda lang: " ".join(rng.choice(parts[lang]) + rng.choice(parts[lang]) for _ in range(30))
    known = spark.createDataFrame([(text(k), k) for k in parts for _ in range(60)] + [("the", None), (None, "aa")], "text string, lang string")
    asked = [(i, text("aa" if i % 2 else "bb")) for i in range(40)] + [(40, None), (41, ""), (42, "12 + 3 = 15")]
    found = language.identify_languages(spark.createDataFrame(asked, "doc_id long, text string"), known, rounds=60).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in found} == {i: "und" if i >= 40 else "aa" if i % 2 else "bb" for i in range(43)}
    assert all(0 <= r["score"] <= 1 for r in found)


def test_quality_tells_junk_from_text(spark):
    # Good and bad texts made up for the test.
    rng = random.Random(4)
    line = lambda: " ".join(f"{w}{rng.choice('abcdefgh')}" for w in words(rng, 12)) + "."
    good = [" ".join(line() for _ in range(8)) for _ in range(200)]
    bad = [g.upper().replace(" ", "!! ") for g in good[:12]] + ["same " * 90] * 12 + [g.replace(" ", "$$$ ") for g in good[12:24]]
    frame = spark.createDataFrame(list(enumerate([*good, *bad, None, "", " "])), "doc_id long, text string")
    kept = {r["doc_id"] for r in quality.score_quality(frame).where("keep").collect()}
    assert kept == set(range(200))


@pytest.mark.parametrize("job", [
    similar.similar_documents, similar.one_of_each_group, repeats.remove_repeats, mixing.mix_sources, quality.score_quality,
    lambda d: toxicity.score_toxicity(d, d.selectExpr("text", "1 as toxic")),
    lambda d: language.identify_languages(d, d.selectExpr("text", "'a' as lang")),
])
def test_empty_documents_give_empty_results(documents, job):
    assert job(documents.limit(0)).collect() == []


def test_empty_vectors_and_pages_give_empty_results(spark, vocabulary):
    none = spark.createDataFrame([], "vec_id long, embedding array<double>, label long")
    assert search.nearest(none, none).collect() == vectors.similar_vectors(none).collect() == []
    assert pages.extract_text(spark.createDataFrame([], "page_id long, html string"), made_up=20, rounds=1).collect() == []
    assert packing.pack_documents(spark.createDataFrame([], DOCS), vocabulary).collect() == []




def test_words_in_use_outlast_the_limit_of_remembered_words(vocabulary, monkeypatch):
    monkeypatch.setattr(packing, "CACHED_WORDS", 3)
    with open(vocabulary, encoding="utf-8") as f:
        words = packing.WordIds(f.read())
    for text in ("one two three four", "one five", "one six seven eight", "one nine", "one two"):
        ids, _ = words.of(pa.array([text]))
        assert ids.tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids
        assert "one" in words and max(len(words), len(words.before)) <= 3 + 4  # the limit and the words of a text
