"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads windows of a text forwards and backwards and gives every byte a probability per
language; a document's probabilities are the means over all its bytes. Gates and states use
piecewise linear curves, which cost a fraction of the smooth ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordtally.llm.hashing import parts_by_bytes, text_bytes
from wordtally.sources.tables import read_table

WINDOW = 64
#: Letters, and numerals such as ½ that only str.isalpha tells from letters.
LETTER_LIKE = re.compile(r"[^\W\d_]")
UNKNOWN = "und"
#: A longer text is learned from in this many excerpts, spread evenly from its start to its end.
EXCERPTS, EXCERPT_CHARACTERS = 40, 500
PREDICTED = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]


class ByteTagger:
    """The network: byte vectors, one recurrent layer each way, and a linear output per position.

    Arrays have texts on the last axis: byte codes are (window, texts), states (window, hidden, texts).
    """

    def __init__(self, classes: int, hidden: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        near = lambda *shape: rng.normal(0, 0.2, shape).astype(np.float32)
        self.weights = {"out": near(classes, 2 * hidden), "bias": np.zeros((classes, 1), np.float32)}
        for side in "fb":
            # Input and recurrent weights of the update gate, the reset gate and the new state.
            given = near(3 * hidden, 256)
            given[: 2 * hidden] = 0.5 + given[: 2 * hidden] / 4
            self.weights |= {f"in_{side}": given, f"rec_{side}": near(3 * hidden, hidden)}
        self.hidden = hidden

    def run(self, codes: np.ndarray, side: str, steps: list | None = None) -> np.ndarray:
        """States after each byte, read forwards or backwards; ``steps`` gets what training needs."""
        size, w_in, w_rec = self.hidden, self.weights[f"in_{side}"], self.weights[f"rec_{side}"]
        states = np.zeros((len(codes), size, codes.shape[1]), np.float32)
        state = np.zeros((size, codes.shape[1]), np.float32)
        for t in range(len(codes)) if side == "f" else reversed(range(len(codes))):
            given = np.take(w_in, codes[t], axis=1, mode="clip")
            kept = w_rec @ state
            gates = kept[: 2 * size] + given[: 2 * size]
            np.minimum(np.maximum(gates, 0, out=gates), 1, out=gates)
            new = kept[2 * size :] * gates[size:]
            new += given[2 * size :]
            np.minimum(np.maximum(new, -1, out=new), 1, out=new)
            if steps is not None:
                steps.append((t, state, gates, kept[2 * size :], new))
            state = state - new
            state *= gates[:size]
            state += new
            states[t] = state
        return states

    def probabilities(self, states: np.ndarray) -> np.ndarray:
        """Class probabilities per position; states lie between -1 and 1, so nothing overflows."""
        scores = np.exp(self.weights["out"] @ states + self.weights["bias"])
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def label(self, codes: np.ndarray) -> np.ndarray:
        """Class probabilities (window, classes, texts) of every byte."""
        return self.probabilities(np.concatenate([self.run(codes, "f"), self.run(codes, "b")], axis=1))

    def gradients(self, codes: np.ndarray, labels: np.ndarray, inside: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss over all positions, by backpropagation through time."""
        size, steps = self.hidden, {"f": [], "b": []}
        states = np.concatenate([self.run(codes, s, steps[s]) for s in "fb"], axis=1)
        error = self.probabilities(states)
        error[:, labels, np.arange(len(labels))] -= 1
        error *= (inside / inside.sum())[:, None]
        grads = {"out": np.einsum("tcb,thb->ch", error, states), "bias": error.sum((0, 2))[:, None]}
        back = self.weights["out"].T @ error
        for k, side in enumerate("fb"):
            w_rec = self.weights[f"rec_{side}"]
            g_in, g_rec = np.zeros((256, 3 * size), np.float32), np.zeros_like(w_rec)
            carried = np.zeros((size, len(labels)), np.float32)
            for t, before, gates, kept, new in reversed(steps[side]):
                d = carried + back[t][k * size : (k + 1) * size]
                d_new = d * (1 - gates[:size]) * (np.abs(new) < 1)
                d_gates = np.concatenate([d * (before - new), d_new * kept]) * ((gates > 0) & (gates < 1))
                d_kept = np.concatenate([d_gates, d_new * gates[size:]])
                np.add.at(g_in, codes[t], np.concatenate([d_gates, d_new]).T)
                g_rec += d_kept @ before.T
                carried = d * gates[:size] + w_rec.T @ d_kept
            grads |= {f"in_{side}": g_in.T, f"rec_{side}": g_rec}
        return grads


def windows(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into windows: codes (window, count), which of them lie inside, each one's text."""
    counts = -(-np.diff(at) // WINDOW)
    owner = np.repeat(np.arange(len(counts)), counts)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    if not len(owner):
        return np.zeros((WINDOW, 0), np.uint8), np.zeros((WINDOW, 0), bool), owner
    places = (at[owner] + nth * WINDOW)[None, :] + np.arange(WINDOW)[:, None]
    inside = places < at[owner + 1]
    return np.where(inside, data[np.minimum(places, len(data) - 1)], 0), inside, owner


def train(texts: list[str], labels: np.ndarray, classes: int, hidden: int, rounds: int, batch: int = 256) -> ByteTagger:
    """Fit the network to windows drawn from the texts, with Adam."""
    model, rng = ByteTagger(classes, hidden), np.random.default_rng(1)
    codes, inside, owner = windows(*text_bytes(pa.array(texts, pa.string())))
    first, second = ({k: np.zeros_like(v) for k, v in model.weights.items()} for _ in range(2))
    by_class = [np.flatnonzero(labels[owner] == c) for c in range(classes)]
    by_class = [c for c in by_class if len(c)]
    rounds = rounds if by_class else 0
    for step in range(1, rounds + 1):
        pick = np.concatenate([rng.choice(c, -(-batch // len(by_class))) for c in by_class])
        rate = 0.02 * (1 - step / (rounds + 1))
        for k, g in model.gradients(codes[:, pick], labels[owner[pick]], inside[:, pick]).items():
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.01 * (g * g - second[k])
            model.weights[k] -= (rate * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return model


def document_probabilities(model: ByteTagger, texts: pa.Array) -> np.ndarray:
    """Mean class probabilities over all bytes of each text; an empty text has zeros."""
    data, at = text_bytes(texts)
    total = np.zeros((len(texts), len(model.weights["bias"])))
    codes, inside, owner = windows(data, at)
    for a in range(0, codes.shape[1], 2048):
        some = slice(a, a + 2048)
        np.add.at(total, owner[some], np.einsum("tcb,tb->bc", model.label(codes[:, some]), inside[:, some].astype(np.float32)))
    return total / np.maximum(np.diff(at), 1)[:, None]


def has_letter(text: str | None) -> bool:
    """Whether any character is a letter; numerals such as ½ or ② are none."""
    return any(found[0].isalpha() for found in LETTER_LIKE.finditer(text or ""))


def excerpts(text: Column) -> Column:
    """The text, or evenly spread excerpts of one that is longer than all of them together."""
    step = (F.length(text) - EXCERPT_CHARACTERS) / (EXCERPTS - 1)
    pieces = F.transform(
        F.sequence(F.lit(0), F.lit(EXCERPTS - 1)),
        lambda k: F.substring(text, F.floor(k * step).cast("int") + 1, F.lit(EXCERPT_CHARACTERS)))
    return F.when(F.length(text) > EXCERPTS * EXCERPT_CHARACTERS, F.array_join(pieces, " ")).otherwise(text)


def identify_languages(
    documents: DataFrame, training: DataFrame, per_language: int = 400, hidden: int = 8, rounds: int = 400
) -> DataFrame:
    """Add the most likely language of every whole text, and its probability.

    The network learns from the text and non-null lang of ``training``: of each language the
    ``per_language`` documents that come first by a hash of their text; of those over 20,000
    characters it reads evenly spread excerpts. Predictions read whole texts. ``documents`` gets the
    columns lang_pred and score, which replace columns of those names. A null text or one without a
    letter gives ``und`` with score 0, as does everything if there is nothing to learn from.
    """
    order = W.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    known = training.where("lang is not null and length(text) > 0").select("lang", "text")
    picked = known.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= per_language)
    sample = picked.select("lang", excerpts(F.col("text")).alias("text")).toPandas()
    languages = sorted(set(sample["lang"]))
    model = train(list(sample["text"]), np.searchsorted(languages, list(sample["lang"])), len(languages), hidden, rounds)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts_by_bytes(batch, "text", 1 << 20):
                found = document_probabilities(model, part["text"]) if languages else np.zeros((part.num_rows, 1))
                known = np.array([bool(languages) and has_letter(t) for t in part["text"].to_pylist()], bool)
                names = np.array([*languages, UNKNOWN], object)[np.where(known, found.argmax(1), -1)]
                yield (part.append_column("lang_pred", pa.array(names, pa.string()))
                       .append_column("score", pa.array(np.where(known, found.max(1), 0.0))))

    rows = documents.drop("lang_pred", "score")
    return rows.mapInArrow(predict, T.StructType([*rows.schema, *PREDICTED]))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document; learned from two thirds of them, by a checksum of the id."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    documents = read_table(spark, base, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    found = identify_languages(documents.drop("lang"), documents.where("not held_out"))
    return found.select("doc_id", "held_out", "lang_pred", "score")
