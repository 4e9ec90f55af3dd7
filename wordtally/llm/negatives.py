"""Hard negatives for contrastive training, from exact integer scores of anchors and candidates."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.llm.search import NONE, Best, beside, groups_of, meetings, merge, usable_vectors

#: Rows of a tile of anchors or of candidates.
TILE = 1024
#: Matrices with a side of up to this length are multiplied directly.
LEAF = 32


def strassen(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The matrix product of whole numbers, with seven half-size products in place of eight.

    Odd sides are padded with zeros. Additions are exact: sums beyond 64 bits wrap around and wrap
    back, so every entry that fits into 64 bits is right.
    """
    (rows, inner), columns = left.shape, right.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return _product(left, right)
    left = np.pad(left, ((0, rows % 2), (0, inner % 2)))
    right = np.pad(right, ((0, inner % 2), (0, columns % 2)))
    m, k, n = left.shape[0] // 2, left.shape[1] // 2, right.shape[1] // 2
    a, b, c, d = left[:m, :k], left[:m, k:], left[m:, :k], left[m:, k:]
    e, f, g, h = right[:k, :n], right[:k, n:], right[k:, :n], right[k:, n:]
    p1, p2, p3 = strassen(a, f - h), strassen(a + b, h), strassen(c + d, e)
    p4, p5 = strassen(d, g - e), strassen(a + d, e + h)
    p6, p7 = strassen(b - d, g + h), strassen(a - c, e + f)
    out = np.empty((2 * m, 2 * n), left.dtype)
    out[:m, :n], out[:m, n:] = p5 + p4 - p2 + p6, p1 + p2
    out[m:, :n], out[m:, n:] = p3 + p4, p1 + p5 - p3 - p7
    return out[:rows, :columns]


def _product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A direct product, through floating point where that is exact, as it is many times faster."""
    if left.dtype == object or left.shape[1] * _most(left) * _most(right) >= 2**53:
        return left @ right
    return (left.astype(float) @ right.astype(float)).astype(np.int64)


def _most(matrix: np.ndarray) -> int:
    return max(abs(int(matrix.max())), abs(int(matrix.min())), 1)


def scores(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of rows of whole numbers given as floats; those beyond 64 bits stay at the limit."""
    most = anchors.shape[1] * max(np.abs(anchors).max(), 1) * max(np.abs(candidates).max(), 1)
    if most < 2**62:
        return strassen(anchors.astype(np.int64), candidates.astype(np.int64).T)
    whole = lambda m: np.array([[int(x) for x in row] for row in m], object)
    return np.clip(strassen(whole(anchors), whole(candidates).T), NONE + 1, -(NONE + 1)).astype(np.int64)


def _tiles(rows: DataFrame, families: int, name: str) -> DataFrame:
    """Rows gathered into arrays of about TILE, each from one family of labels; (size, family, ``name``, block).

    All rows of a label have the same family. A family is cut into as many parts as its size needs.
    """
    rows = rows.withColumn("size", F.size("embedding")).withColumn("family", F.pmod(F.xxhash64("label"), F.lit(families)))
    parts = rows.groupBy("size", "family").agg(F.ceil(F.count("*") / TILE).alias("parts"))
    return (
        rows.join(parts, ["size", "family"])
        .groupBy("size", "family", F.pmod(F.xxhash64("vec_id"), F.col("parts")).alias("part"))
        .agg(F.collect_list(F.struct(*[c for c in rows.columns if c not in ("size", "family")])).alias(name))
        .withColumn("block", F.xxhash64("size", "family", "part")).drop("part")
    )


def _matrix(rows: pa.StructArray) -> np.ndarray:
    values = rows.field("embedding").flatten().to_numpy(zero_copy_only=False)
    return np.floor(256 * values.astype(float)).reshape(len(rows), -1)


def _compare(batches: Iterator[pa.RecordBatch], keys: list[str], searches: Callable[[pa.StructArray], Searches]) -> Iterator[pa.RecordBatch]:
    """Score every tile of candidates with the anchors it meets; the rows found for each set of anchors."""
    held, states = None, []
    for asked, row in meetings(batches, keys):
        if asked is not held:
            yield from (state.rows() for state in states)
            held, states = asked, [searches(r["anchors"].values) for r in asked]
        candidates = row["candidates"].values
        matrix, ids = _matrix(candidates), candidates.field("vec_id").to_numpy()
        for state in states:
            labels = pa.concat_arrays([state.labels, candidates.field("label")]).dictionary_encode().indices.to_numpy()
            anchors = len(state.labels)
            state.offer(scores(state.matrix, matrix), ids, labels[:anchors, None] == labels[None, anchors:])
    yield from (state.rows() for state in states)


class Searches:
    """What is looked for with one tile of anchors, and the best found so far."""

    def __init__(self, anchors: pa.StructArray):
        self.ids, self.labels, self.matrix = anchors.field("vec_id").to_numpy(), anchors.field("label"), _matrix(anchors)


class Positives(Searches):
    """The ``k`` best other rows of each anchor's label."""

    def __init__(self, anchors: pa.StructArray, k: int):
        super().__init__(anchors)
        self.best = Best(len(anchors), k)

    def offer(self, score: np.ndarray, ids: np.ndarray, same: np.ndarray) -> None:
        able = same & (self.ids[:, None] != ids[None, :])
        self.best.offer(np.arange(len(score)), np.where(able, score, NONE), ids)

    def rows(self) -> pa.RecordBatch:
        anchor, ids, score = self.best.found()
        return pa.RecordBatch.from_pydict({"anchor_id": self.ids[anchor], "vec_id": ids, "score": score})


class Negatives(Searches):
    """For each anchor and positive, the ``k`` best rows of other labels within ``least`` to ``most`` percent of the positive's score."""

    def __init__(self, anchors: pa.StructArray, k: int, least: int, most: int):
        super().__init__(anchors)
        goals, self.counts = anchors.field("goals").flatten(), anchors.field("goals").value_lengths().to_numpy()
        self.first = np.cumsum(self.counts) - self.counts
        self.goal_ids, self.goal_scores = goals.field("id").to_numpy(), goals.field("score").to_numpy()
        self.low = np.array([-(-least * int(g) // 100) for g in self.goal_scores])
        self.high = np.array([most * int(g) // 100 for g in self.goal_scores])
        self.best = Best(len(goals), k)

    def offer(self, score: np.ndarray, ids: np.ndarray, same: np.ndarray) -> None:
        score = np.where(same, NONE, score)
        for n in range(self.counts.max()):
            anchors = np.flatnonzero(self.counts > n)
            goals = self.first[anchors] + n
            part = score if len(anchors) == len(score) else score[anchors]
            self.best.offer(goals, part, ids, self.low[goals], self.high[goals])

    def rows(self) -> pa.RecordBatch:
        goal, ids, score = self.best.found()
        anchor = np.repeat(self.ids, self.counts)
        return pa.RecordBatch.from_pydict({
            "anchor_id": anchor[goal], "positive_id": self.goal_ids[goal], "positive_score": self.goal_scores[goal],
            "vec_id": ids, "score": score})


def hard_negatives(
    anchors: DataFrame, vectors: DataFrame, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95,
) -> DataFrame:
    """Per anchor and positive, the highest scoring vectors of other labels within a window of scores.

    ``vectors`` has vec_id, embedding and label; ``anchors`` is a part of it. A component x counts as
    floor(256 * x), and a score is an exact inner product. An anchor's positives are its ``positives``
    best other rows of the same label. A negative has another label and a score of ``least`` to
    ``most`` percent of the positive's. Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score, up to ``negatives`` rows per anchor and positive.

    Equal scores go to the smaller vec_id, and scores beyond 64 bits stay at the limit. Rows without
    an id or a label, and vectors that are null, empty or hold a null or non-finite component, take no
    part; only vectors of equal length meet. Of rows that share a vec_id one stays. An empty table
    gives no rows, and other columns are ignored.
    """
    usable = usable_vectors(vectors.where("label is not null"), "label")
    asking = usable_vectors(anchors.where("label is not null"), "label")
    groups, families = groups_of(vectors), max(1, usable.count() // TILE)
    tiles = _tiles(usable, families, "candidates").checkpoint()

    def find_positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _compare(batches, ["size", "family"], lambda tile: Positives(tile, positives))

    def find_negatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _compare(batches, ["size"], lambda tile: Negatives(tile, negatives, least, most))

    by_label = beside(_tiles(asking, families, "anchors"), tiles, ["size", "family"], F.size("anchors"), groups)
    found = by_label.mapInArrow(find_positives, "anchor_id long, vec_id long, score long")
    goals = merge(found, ["anchor_id"], positives).groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list(F.struct("rank", F.col("vec_id").alias("id"), "score"))).alias("goals"))
    aims = _tiles(asking.join(goals, "vec_id"), 1, "anchors").drop("family").checkpoint()
    found = beside(aims, tiles.drop("family"), ["size"], F.size("anchors"), groups).mapInArrow(
        find_negatives, "anchor_id long, positive_id long, positive_score long, vec_id long, score long")
    return merge(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
