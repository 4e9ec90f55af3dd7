"""Toxic documents and the sentences that make them so, learned from labels of whole documents.

A document is toxic if any of its sentences is: its probability is the noisy-or of the sentences'
own. Training passes the document's error back to its sentences in proportion to their share, so
the model learns which words offend although no sentence was ever labelled.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordtally.sources.tables import read_table

SLOTS = 1 << 18
#: A sentence ends at a line end or after closing punctuation and white space.
SENTENCE_END = re.compile(rb"(?<=[.!?])\s+|\n")
EDGES = "".join(map(chr, range(33, 48))) + ":;<=>?@[\\]^_`{|}~¡¿«»“”„…"
#: Lengths of the beginnings of words that are looked at.
STEMS = (3, 4, 5)
#: Score of a sentence before anything is learned: almost surely clean, even among hundreds.
START_BIAS = -9.0
#: Weight of the sum of absolute weights in the loss.
SPARSITY = 0.001
#: Words remembered by a task before it starts afresh.
CACHED_WORDS = 200_000
SPANS = T.ArrayType(T.StructType([
    T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("score", T.DoubleType())]))
SCORED = [T.StructField("score", T.DoubleType()), T.StructField("sentences", SPANS)]


def word_slots(word: bytes) -> list[int]:
    """Slots of a word without case and surrounding punctuation: the whole word and its beginnings.

    The beginnings stand for the stem, which inflected forms share.
    """
    word = word.decode(errors="replace").strip(EDGES).lower()
    parts = [word, *("^" + word[:n] for n in STEMS)] if word else []
    return [zlib.crc32(p.encode()) % SLOTS for p in parts]


def train(texts: list[str], toxic: np.ndarray, rounds: int, least: int) -> tuple[np.ndarray, float]:
    """Slot weights and bias of the sentence score, fitted to document labels.

    Slots seen in fewer than ``least`` documents keep weight 0.
    """
    known: dict[bytes, int] = {}
    words, sentence_starts, document_starts = [], [], []
    for text in texts:
        document_starts.append(len(sentence_starts))
        for sentence in SENTENCE_END.split(text.encode()):
            sentence_starts.append(len(words))
            words += [known.setdefault(w, len(known)) for w in sentence.split() or [b""]]
    words, sentence_starts, document_starts = (np.array(c, np.int64) for c in (words, sentence_starts, document_starts))
    sentence_of = np.repeat(np.arange(len(sentence_starts)), np.diff(np.r_[sentence_starts, len(words)]))
    document_of = np.repeat(np.arange(len(document_starts)), np.diff(np.r_[document_starts, len(sentence_starts)]))
    slots = [word_slots(w) for w in known]
    slot_word = np.repeat(np.arange(len(slots)), [len(s) for s in slots])
    slots = np.array([s for some in slots for s in some], np.int64)

    # Words seen in a document count once there, however often they occur.
    pairs = np.unique(document_of[sentence_of] * len(known) + words) if len(words) else words
    seen = np.bincount(slots, np.bincount(pairs % max(1, len(known)), minlength=len(known))[slot_word], SLOTS)
    slot_word, slots = slot_word[seen[slots] >= least], slots[seen[slots] >= least]
    weights, bias = np.zeros(SLOTS), START_BIAS
    moved, moved_bias = np.full(SLOTS, 1e-8), 1e-8
    share = np.where(toxic == 1, 0.5 / max(1, (toxic == 1).sum()), 0.5 / max(1, (toxic == 0).sum()))
    for _ in range(rounds if len(words) else 0):
        word_weight = np.bincount(slot_word, weights[slots], len(known))
        score = np.bincount(sentence_of, word_weight[words], len(sentence_starts)) + bias
        chance = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        clean = np.exp(np.bincount(document_of, np.log1p(-np.minimum(chance, 1 - 1e-12)), len(document_starts)))
        # The log loss by each sentence's score: its chance, times what the label makes of it.
        pull = np.where(toxic == 1, -clean / np.maximum(1 - clean, 1e-9), 1.0) * share
        error = chance * pull[document_of]
        step = np.bincount(slots, np.bincount(words, error[sentence_of], len(known))[slot_word], SLOTS)
        moved += step**2
        rate = 0.3 / np.sqrt(moved)
        weights -= rate * step
        # Words that tell nothing fall back to 0.
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * SPARSITY, 0)
        moved_bias += error.sum() ** 2
        bias -= 0.3 * error.sum() / np.sqrt(moved_bias)
    return weights.astype(np.float32), float(bias)


class WordWeights(dict):
    """Weight of each word as written, worked out once."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: bytes) -> float:
        self[word] = weight = float(self.weights[word_slots(word)].sum())
        return weight


def some_of_each_label(labelled: DataFrame, per_label: int, by: str) -> DataFrame:
    """Up to ``per_label`` rows with toxic 0 and as many with 1, the first by a hash of the column ``by``.

    Every task hands on only as many rows as are asked for.
    """
    first = lambda toxic: labelled.where(F.col("toxic") == toxic).orderBy(F.xxhash64(by), by).limit(per_label)
    return first(0).unionByName(first(1))


def score_toxicity(documents: DataFrame, labelled: DataFrame, per_label: int = 2000, rounds: int = 150) -> DataFrame:
    """Add the probability that a whole text is toxic, and its offending sentences.

    The model learns from text and toxic (0 or 1) of ``labelled``: of each label the ``per_label``
    documents that come first by a hash of their text. ``documents`` gets the columns score and
    sentences (start and end in bytes and score of every sentence scored 0.5 or more), which
    replace columns of those names. A null or empty text has no sentence and scores low; without
    anything to learn from, so does every text.
    """
    known = labelled.where("text is not null").select("text", "toxic")
    sample = some_of_each_label(known, per_label, "text").toPandas()
    weights, bias = train(list(sample["text"]), sample["toxic"].to_numpy(np.int64), rounds, max(3, len(sample) // 400))
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordWeights(shared.value)
        for batch in batches:
            scores, spans = [], []
            for text in batch["text"]:
                if len(words) > CACHED_WORDS:
                    words.clear()
                data = (text.as_py() or "").encode()
                sums = np.array([sum(map(words.__getitem__, s.split())) for s in SENTENCE_END.split(data)])
                chance = 1 / (1 + np.exp(-np.clip(sums + bias, -30, 30)))
                scores.append(float(-np.expm1(np.log1p(-np.minimum(chance, 1 - 1e-12)).sum())))
                spans.append(_places(data, chance) if (chance >= 0.5).any() else [])
            yield (batch.append_column("score", pa.array(scores, pa.float64()))
                   .append_column("sentences", pa.array(spans, FOUND)))

    FOUND = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
    rows = documents.drop("score", "sentences")
    return rows.mapInArrow(score, T.StructType([*rows.schema, *SCORED]))


def _places(data: bytes, chance: np.ndarray) -> list[dict]:
    """Where the sentences with a chance of 0.5 or more stand."""
    ends = [m.span() for m in SENTENCE_END.finditer(data)] + [(len(data), len(data))]
    starts = [0, *(b for _, b in ends)]
    return [{"start": starts[i], "end": ends[i][0], "score": float(chance[i])} for i in np.flatnonzero(chance >= 0.5)]


def document_toxicity(spark: SparkSession, base: str, per_label: int = 2000) -> DataFrame:
    """Toxicity of every document; learned from four fifths of the labels, by a checksum of the id.

    Up to ``per_label`` labels of each kind are chosen before any text is read for them.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    documents = read_table(spark, base, "documents").select("doc_id", "text", held_out.alias("held_out"))
    labels = read_table(spark, base, "labels").select("doc_id", "toxic").where(~held_out)
    known = documents.join(F.broadcast(some_of_each_label(labels, per_label, "doc_id")), "doc_id")
    return score_toxicity(documents, known, per_label).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences")
