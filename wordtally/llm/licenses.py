"""Licence notices in documents, found by their rare words and the places these stand in."""

from __future__ import annotations

import math
import string
from collections import Counter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.sources.tables import read_table

#: What stands between words: ASCII characters other than digits and small letters.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Rare words looked up for each notice, and the share of them that has to be in place.
RARE_WORDS = 6
IN_PLACE = 0.5


class Notice(NamedTuple):
    """A licence notice: its label, its words, and a phrase of it that must occur word for word."""

    label: str
    text: str
    phrase: str


#: Names of licences. Each is a whole phrase, every place of which counts.
NAMES = [
    Notice("gpl", "gnu general public license", "gnu general public license"),
    Notice("apache", "apache license", "apache license"),
    Notice("cc-by", "cc by", "cc by"),
    Notice("mit", "mit license", "mit license"),
]
#: Opening words of common licences and notices, which may differ in some words.
NOTICES = [
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
           "the following conditions are met", "redistribution and use in source and binary forms"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
           "granted", "permission to use copy modify"),
    Notice("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
           "documentation files", "permission is hereby granted free of charge"),
    Notice("mpl", "terms of the mozilla public license", "mozilla public license"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
]


def rare_words(notices: list[Notice]) -> list[list[tuple[str, int]]]:
    """For each notice the words with the highest inverse document frequency among all, and their positions.

    Names take all of their words. Longer words go first where frequencies are equal, as short ones are common
    in any text. A word that a notice repeats is looked up at its first place.
    """
    frequency = Counter(w for n in notices for w in set(n.text.split()))
    chosen = []
    for notice in notices:
        words = notice.text.split()
        rank = {w: (-math.log(len(notices) / frequency[w]), -len(w), words.index(w)) for w in words}
        best = sorted(rank, key=rank.get)
        chosen.append([(w, words.index(w)) for w in (best if notice.text == notice.phrase else best[:RARE_WORDS])])
    return chosen


def words_of(text: Column) -> Column:
    """The words of a text with A-Z lower-cased: runs of digits, letters a-z and characters beyond ASCII."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, BETWEEN), "")


def _each(values: Column, make) -> Column:
    """``make(value, index)`` of every value, without those that are null."""
    return F.array_compact(F.transform(values, make))


def find_licenses(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Licence names and notices in every whole text.

    An index maps the rarest words of each notice to their positions in it. Every hit in a text then
    says where the notice would start. Where enough rare words agree on one start, the notice's key
    phrase is compared word for word. A name counts wherever all of its words follow one another.

    Returns one row per row of ``documents``: the key, n_words, n_base (places of names), first_word and
    last_word (the smallest and largest word number at which a name starts, from 0; else null),
    base_labels (of names), labels (of names and notices; both distinct, sorted and joined by commas)
    and score (the greatest share of rare words in place, 1 for a name, 0 without a label).

    Null and empty texts have no words and no labels. Repeated rows and null keys are kept as they are,
    and other columns are ignored. A text is worked on in its own row, so nothing is shuffled.
    """
    notices = NAMES + NOTICES
    rare = rare_words(notices)
    postings: dict[str, list[Column]] = {}
    for number, chosen in enumerate(rare):
        for word, at in chosen:
            postings.setdefault(word, []).append(F.struct(F.lit(number).alias("notice"), F.lit(at).alias("at")))
    index = F.create_map(*[c for word, places in postings.items() for c in (F.lit(word), F.array(*places))])
    of_notice = lambda values, notice: F.element_at(F.array(*map(F.lit, values)), notice + 1)
    needed = [len(r) if n in NAMES else math.ceil(len(r) * IN_PLACE) for n, r in zip(notices, rare, strict=True)]
    phrases = F.array(*[F.array(*map(F.lit, n.phrase.split())) for n in notices])
    phrase_at = [f" {n.text} ".index(f" {n.phrase} ") and len(n.text[: n.text.index(n.phrase)].split()) for n in notices]

    def confirmed(place: Column) -> Column:
        phrase, start = F.element_at(phrases, place.notice + 1), place.start + of_notice(phrase_at, place.notice)
        return F.when(start >= 0, F.slice("words", start + 1, F.size(phrase)) == phrase).otherwise(False)

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    hits = _each(F.col("words"), lambda word, i: F.when(word.isin(list(postings)), F.struct(word.alias("word"), i.alias("place"))))
    votes = F.flatten(F.transform("hits", lambda hit: F.transform(
        F.element_at(index, hit.word), lambda p: F.struct(p.notice.alias("notice"), (hit.place - p["at"]).alias("start")))))
    turns = _each(F.col("votes"), lambda vote, i: F.when(
        (i == 0) | (vote != F.get("votes", i - 1)), F.struct(vote.notice.alias("notice"), vote.start.alias("start"), i.alias("i"))))
    places = F.transform("turns", lambda turn, i: F.struct(
        turn.notice.alias("notice"), turn.start.alias("start"),
        (F.coalesce(F.get("turns", i + 1).i, F.size("votes")) - turn.i).alias("votes")))
    able = F.filter("places", lambda p: (p.votes >= of_notice(needed, p.notice)) & confirmed(p))
    names = F.transform(F.filter("found", lambda p: p.notice < len(NAMES)), lambda p: p.start)
    label = lambda p: of_notice([n.label for n in notices], p.notice)
    share = lambda p: p.votes / of_notice([len(r) for r in rare], p.notice)
    return (
        documents.select(F.col(key), words_of(F.col(text)).alias("words"))
        .select(key, "words", hits.alias("hits"))
        .select(key, "words", F.sort_array(votes).alias("votes"))
        .select(key, "words", "votes", turns.alias("turns"))
        .select(key, "words", places.alias("places"))
        .select(key, "words", able.alias("found"))
        .select(key, F.size("words").cast("long").alias("n_words"), "found", names.alias("names"))
        .select(
            key, "n_words", F.size("names").cast("long").alias("n_base"), F.array_min("names").cast("long").alias("first_word"),
            F.array_max("names").cast("long").alias("last_word"),
            joined(F.transform(F.filter("found", lambda p: p.notice < len(NAMES)), label)).alias("base_labels"),
            joined(F.transform("found", label)).alias("labels"),
            F.coalesce(F.array_max(F.transform("found", share)), F.lit(0.0)).alias("score"))
    )


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licence names and notices in every document."""
    return find_licenses(read_table(spark, base, "documents"))
