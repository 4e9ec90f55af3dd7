"""Licence names at every place against a plain search, and notices that differ in some words."""

import random
import re
import string

from wordtally.llm.licenses import find_licenses

NAMES = {"gpl": "gnu general public license", "apache": "apache license", "cc-by": "cc by", "mit": "mit license"}
SCHEMA = "doc_id long, text string, words string, found int, n_words string"


def plain(text):
    lowered = (text or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)
    places = [(i, label) for label, name in NAMES.items() for i in range(len(words)) if words[i : i + name.count(" ") + 1] == name.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({n for _, n in places}))


def scan(spark, texts):
    rows = [(i, t, "clash", 1, "clash") for i, t in enumerate(texts)]
    found = find_licenses(spark.createDataFrame(rows, SCHEMA)).orderBy("doc_id").collect()
    assert [r["doc_id"] for r in found] == list(range(len(texts)))
    return found


def test_names_equal_a_plain_search(spark):
    rng = random.Random(3)
    words = "gnu general public license Apache LICENSE cc by mit é 数据 İ K the 2 0".split()
    # Made-up texts of licence words in any order.
    texts = [rng.choice([" ", "\n-", "\t"]).join(rng.choices(words, k=rng.randrange(60))) for _ in range(300)]
    texts += [None, "", " .,", "CC-BY", "cc\x00by", "MIT License " * 30000, "mit license", "mit license"]
    for text, row in zip(texts, scan(spark, texts), strict=True):
        assert tuple(row)[1:6] == plain(text)
        assert set(filter(None, row["base_labels"].split(","))) <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1


def test_notices_are_found_with_some_words_changed(spark):
    texts = [
        "x y Permission is hereby granted, free of charge, to any person obtaining a copy of this tool and related documentation",
        "Redistribution and use in source and binary forms, with or without modification, are permitted if you ask",
        "permission is granted to any person obtaining documentation files", "under the terms of the Mozilla Public License",
        "use in source and binary forms", "Licensed under CC BY-NC 4.0."]
    found = scan(spark, texts)
    assert [r["labels"] for r in found] == ["mit", "bsd", "", "mpl", "", "cc-by,cc-by-nc"]
    assert [r["score"] > 0 for r in found] == [True, True, False, True, False, True]


def test_an_empty_table(spark):
    assert scan(spark, []) == []
