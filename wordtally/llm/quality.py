"""Text quality without labelled data: rough rules vote, and a model learns from their agreement.

Several labellers look at one sign of bad text each and vote good, bad or not at all. Expectation
maximisation finds how often each votes how on good texts and on each kind of bad ones, and with that
how likely each document is good. A linear model over hashed word shapes then learns those likelihoods and scores every text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordtally.sources.tables import read_table

#: Sign, its value up to which a labeller votes good, and the value from which it votes bad.
LABELLERS = [
    ("words that repeat the word before", 0.03, 0.1),
    ("words in capitals", 0.1, 0.3),
    ("words with symbols", 0.02, 0.1),
    ("words with exclamation marks", 0.02, 0.1),
    ("words that occurred before among the hundred words around", 0.45, 0.7),
    ("lines that repeat an earlier line", 0.05, 0.3),
    ("words per sentence end, in hundreds", 0.3, 0.8),
]
SLOTS = 1 << 12
SYMBOL = re.compile(r"[*#%&$|~^=<>{}\[\]\\_+@]")
SHAPES = [(re.compile(r"[^\W\d_A-ZÀ-ÖØ-Þ]+"), "a"), (re.compile(r"[A-ZÀ-ÖØ-Þ]+"), "A"), (re.compile(r"\d+"), "0")]
CACHED_WORDS = 200_000
#: Bits of a word's code: capitals, symbols, exclamation marks and sentence ends, above the slot of its shape.
MARKS = [SLOTS << k for k in range(4)]


class Words(dict):
    """A number for each word as written: the slot of its shape, and bits for its MARKS."""

    def __missing__(self, word: bytes) -> int:
        text = shape = word.decode(errors="replace")
        for pattern, letter in SHAPES:
            shape = pattern.sub(letter, shape)
        marks = len(text) > 1 and text.isupper(), SYMBOL.search(text), "!" in text, text[-1] in ".!?"
        self[word] = code = zlib.crc32(shape.encode()) % SLOTS + sum(m for m, on in zip(MARKS, marks, strict=True) if on)
        return code


def measure(text: str | None, words: Words) -> tuple[list[float], np.ndarray, np.ndarray] | None:
    """The signs of a text, and the slots of its word shapes with their shares; None without words."""
    data = (text or "").encode()
    found = data.split()
    n = len(found)
    if not n:
        return None
    if len(words) > CACHED_WORDS:
        words.clear()
    codes = np.fromiter(map(words.__getitem__, found), np.int64, n)
    same = sum(map(eq, found, found[1:]))
    near = n - sum(len(set(found[i : i + 100])) for i in range(0, n, 100))
    lines = [line for line in data.split(b"\n") if line]
    capitals, symbols, loud, ends = (np.count_nonzero(codes & mark) for mark in MARKS)
    signs = [same / n, capitals / n, symbols / n, loud / n, near / n, 1 - len(set(lines)) / len(lines), n / max(ends, 1) / 100]
    # Repetition has no shape of its own; two slots beyond the shapes stand for it.
    slots, counts = np.unique(codes % SLOTS, return_counts=True)
    more = [k for k, count in enumerate((same, near)) if count]
    counts = np.append(counts, [(same, near)[k] for k in more])
    return signs, np.append(slots, [SLOTS + k for k in more]).astype(np.int64), counts / n


def votes(signs: list[float]) -> str:
    """One letter per labeller: g for good, b for bad, - for no vote."""
    return "".join(
        "g" if value <= good else "b" if value >= bad else "-" for value, (_, good, bad) in zip(signs, LABELLERS, strict=True))


def estimate(patterns: list[str], counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """How likely each vote pattern means a good text, by expectation maximisation.

    Bad texts are bad in different ways, so there is one kind of bad text per labeller beside the
    good ones. A text starts out good without a bad vote, else mostly as one of the kinds whose
    labellers call it bad. Within a kind, labellers are taken to err independently of each other.
    """
    table = np.array([["gb-".index(v) for v in p] for p in patterns])
    bad = table == 1
    member = np.column_stack([np.where(bad.any(1), 0.05, 1), bad / np.maximum(bad.sum(1), 1)[:, None]])
    member /= member.sum(1, keepdims=True)
    for _ in range(rounds):
        mass = counts[:, None] * member
        log_odds = np.tile(np.log(mass.sum(0) + 0.1), (len(table), 1))
        for labeller in table.T:
            rates = np.stack([np.bincount(labeller, m, 3) for m in mass.T], 1) + 1
            log_odds += np.log(rates / rates.sum(0))[labeller]
        member = np.exp(log_odds - log_odds.max(1, keepdims=True))
        member /= member.sum(1, keepdims=True)
    return member[:, 0]


def fit(slots: list[np.ndarray], shares: list[np.ndarray], target: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Weights of the shape slots and, last, the bias of a logistic model of ``target``."""
    row = np.repeat(np.arange(len(slots)), [len(s) for s in slots])
    slot, share = np.concatenate([*slots, []]).astype(int), np.sqrt(np.concatenate([*shares, []]))
    weights, moved = np.zeros(SLOTS + 3), np.full(SLOTS + 3, 1e-8)
    for _ in range(rounds if len(slots) else 0):
        score = np.bincount(row, weights[slot] * share, len(slots)) + weights[-1]
        error = (1 / (1 + np.exp(-score)) - target) / len(slots)
        step = np.bincount(slot, error[row] * share, SLOTS + 3) + 1e-5 * weights
        step[-1] = error.sum()
        moved += step**2
        weights -= 0.3 * step / np.sqrt(moved)
    return weights


def score_quality(documents: DataFrame, per_class: int = 3000) -> DataFrame:
    """Add quality, the probability that a text is good, and keep, whether that is 0.5 or more.

    The labellers vote on every document. The scorer learns from at most ``per_class`` documents
    that the votes call good and as many that they call bad, those first by a hash of their text.
    A text without words has quality 0. Columns named quality and keep are replaced.
    """

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words()
        for batch in batches:
            found = [measure(t.as_py(), words) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array([f and votes(f[0]) for f in found], pa.string())], names=["id", "votes"])

    identified = documents.select(F.xxhash64("text").alias("id"), "text")
    voted = identified.mapInArrow(vote, "id long, votes string").where("votes is not null").checkpoint()
    patterns = voted.groupBy("votes").count().orderBy("votes").toPandas()
    good = estimate(list(patterns["votes"]), patterns["count"].to_numpy(float)) if len(patterns) else np.zeros(0)
    likely = documents.sparkSession.createDataFrame(
        [(p, float(g)) for p, g in zip(patterns["votes"], good, strict=True)], "votes string, good double")
    order = W.partitionBy(F.col("good") >= 0.5).orderBy("id")
    picked = voted.distinct().join(F.broadcast(likely), "votes").withColumn("nth", F.row_number().over(order))
    picked = picked.where(F.col("nth") <= per_class).select("id", "good")
    sample = identified.join(F.broadcast(picked), "id").dropDuplicates(["id"])

    def shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words()
        for batch in batches:
            found = [measure(t.as_py(), words) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["good"], pa.array([f[1].tolist() for f in found]), pa.array([f[2].tolist() for f in found])],
                names=["good", "slots", "shares"])

    learned = sample.mapInArrow(shapes, "good double, slots array<long>, shares array<double>").toPandas()
    weights = fit(list(learned["slots"]), list(learned["shares"]), learned["good"].to_numpy(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words()
        for batch in batches:
            found = [measure(t.as_py(), words) for t in batch["text"]]
            scores = np.array([f is not None and weights[f[1]] @ np.sqrt(f[2]) + weights[-1] for f in found], float)
            scores = np.where([f is not None for f in found], 1 / (1 + np.exp(-scores)), 0.0)
            yield batch.append_column("quality", pa.array(scores)).append_column("keep", pa.array(scores >= 0.5))

    rows = documents.drop("quality", "keep")
    return rows.mapInArrow(score, T.StructType([
        *rows.schema, T.StructField("quality", T.DoubleType()), T.StructField("keep", T.BooleanType())]))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every row of the documents table."""
    return score_quality(read_table(spark, base, "documents").select("doc_id", "text")).drop("text")
