"""Exact top-k search by inner product, in tiles of queries and vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from wordtally.sources.tables import read_table

#: Rows of a tile on each side.
TILE = 2048
#: Queries scored at once; their scores for a tile fit into a processor's cache.
STRIP = 128
#: Rows of queries that a task keeps at once.
HELD = 16384
#: Stands for no score; real scores are greater.
NONE = np.iinfo(np.int64).min


def usable_vectors(vectors: DataFrame, *others: str) -> DataFrame:
    """vec_id, embedding and other columns of rows with an id and only finite components.

    Of rows that share a vec_id, the one with the smallest values stays.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite & (F.size("embedding") > 0))
        .groupBy("vec_id").agg(F.min(F.struct("embedding", *others)).alias("v")).select("vec_id", "v.*")
    )


def groups_of(vectors: DataFrame) -> int:
    """Groups to deal vectors into: a few for each core, so that tasks are even and short lists stay few."""
    return 4 * max(2, vectors.sparkSession.sparkContext.defaultParallelism)


def beside(asked: DataFrame, offered: DataFrame, keys: list[str], rows: Column, groups: int) -> DataFrame:
    """Deal blocks so that every task reads a set of ``asked`` blocks and then a group of ``offered`` ones.

    Blocks with equal ``keys`` meet. ``rows`` is the number of rows in an asked block; a set holds about
    HELD rows, which a task keeps while the offered blocks pass by one at a time. No pair of blocks is ever
    stored, so each block is copied only once per group or set on the other side. Both inputs have a column
    ``block`` that tells their own blocks apart.
    """
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n - 1))
    dealt = lambda n: F.pmod(F.xxhash64("block"), n).cast("long")
    sets = asked.groupBy(keys).agg(F.ceil(F.sum(rows) / HELD).alias("sets"))
    left = asked.join(sets, keys).withColumns({"set": dealt(F.col("sets")), "group": every(F.lit(groups))})
    right = offered.join(sets, keys).withColumns({"group": dealt(F.lit(groups)), "set": every(F.col("sets"))})
    both = left.withColumn("offered", F.lit(False)).unionByName(right.withColumn("offered", F.lit(True)), allowMissingColumns=True)
    cell = [*keys, "set", "group"]
    return both.drop("sets", "block").repartition(*cell).sortWithinPartitions(*cell, "offered")


def meetings(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[list[dict], dict]]:
    """Every offered block of :func:`beside` with the list of asked blocks it meets.

    The list is the same object until the next set or group begins. Blocks are dicts of Arrow scalars.
    """
    cell, held = None, []
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch[name][i] for name in batch.schema.names}
            at = tuple(row[k].as_py() for k in (*keys, "set", "group"))
            if at != cell:
                cell, held = at, []
            if not row["offered"].as_py():
                held.append(row)
            elif held:
                yield held, row


class Best:
    """The ``k`` best scores of each of ``n`` searches so far, with their ids; ties go to the smaller id."""

    def __init__(self, n: int, k: int):
        self.scores, self.ids = np.full((n, k), NONE), np.zeros((n, k), np.int64)

    def offer(self, searches: np.ndarray, scores: np.ndarray, ids: np.ndarray, low: np.ndarray | None = None, high: np.ndarray | None = None) -> None:
        """Take in scores of ``ids`` (columns) for the given searches (rows); NONE stands for no score.

        Only scores from ``low`` to ``high`` count, where given per search.
        """
        k = self.scores.shape[1]
        least = np.maximum(self.scores[searches, -1], NONE + 1)
        if low is not None:
            least = np.maximum(least, low)
        fit = scores >= least[:, None]
        if high is not None:
            fit &= scores <= high[:, None]
        # Searches that many scores fit, as at the start, take only the block's own best.
        many = np.flatnonzero(np.count_nonzero(fit, axis=1) > 8 * k)
        if len(many):
            part = np.where(fit[many], scores[many], NONE)
            fit[many] &= part >= np.partition(part, -k, axis=1)[:, -k, None]
        row, column = np.nonzero(fit)
        changed = np.unique(row)
        old, place = np.nonzero(self.scores[searches[changed]] != NONE)
        old = changed[old]
        values = np.concatenate([self.scores[searches[old], place], scores[row, column]])
        names = np.concatenate([self.ids[searches[old], place], ids[column]])
        row = np.concatenate([old, row])
        order = np.lexsort((names, -values, row))
        row, values, names = row[order], values[order], names[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        first = rank < k
        self.scores[searches[row[first]], rank[first]] = values[first]
        self.ids[searches[row[first]], rank[first]] = names[first]

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Search, id and score of everything kept."""
        search, place = np.nonzero(self.scores != NONE)
        return search, self.ids[search, place], self.scores[search, place]


def merge(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The ``k`` best rows of every key, with their rank, from the short lists of all tasks."""
    best = W.partitionBy(keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _blocks(vectors: DataFrame) -> DataFrame:
    """Vectors of equal length packed into blocks of up to TILE rows, as scaled whole numbers.

    ``kind`` names the smallest number type that holds the block's values exactly.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch["embedding"].offsets.to_numpy())
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                matrix = np.floor(256 * part["embedding"].flatten().to_numpy(zero_copy_only=False).astype(float))
                ids, matrix = part["vec_id"].to_numpy(), matrix.reshape(-1, size)
                kind = "<i2" if np.abs(matrix).max() < 2**15 else "<f8"
                for at in range(0, len(ids), TILE):
                    yield pa.RecordBatch.from_pydict({
                        "size": [int(size)], "ids": [ids[at : at + TILE].tobytes()], "kind": [kind],
                        "matrix": [matrix[at : at + TILE].astype(kind).tobytes()]})

    packed = vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(pack, "size long, ids binary, kind string, matrix binary")
    return packed.withColumn("block", F.xxhash64("ids"))


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of rows of whole numbers, exact; those beyond 64 bits stay at the limit."""
    most = left.shape[1] * max(np.abs(left).max(), 1) * max(np.abs(right).max(), 1)
    if most < 2**53:
        return (left @ right.T).astype(np.int64)
    whole = lambda m: np.array([[int(x) for x in row] for row in m], object)
    return np.clip(whole(left) @ whole(right).T, NONE + 1, -(NONE + 1)).astype(np.int64)


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest scores for every query, itself left out.

    Components are turned into floor(256 * x) and a score is their inner product. Returns query_id,
    rank (from 1), vec_id and score; equal scores go to the smaller vec_id, and there are fewer rows
    if there are fewer vectors. Vectors that are null, empty or hold a null or non-finite component
    take no part, and only vectors of equal length are compared. Other columns are ignored.

    Every task keeps a set of queries and multiplies it with one block of vectors after the other,
    keeping the best k per query; these short lists are merged at the end.
    """

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = lambda row: np.frombuffer(row["matrix"].as_py(), row["kind"].as_py()).reshape(-1, row["size"].as_py()).astype(float)
        names = lambda row: np.frombuffer(row["ids"].as_py(), np.int64)
        held = None

        def found() -> Iterator[pa.RecordBatch]:
            if held is not None:
                query, ids, score = best.found()
                yield pa.RecordBatch.from_pydict({"query_id": query_ids[query], "vec_id": ids, "score": score})

        for asked, row in meetings(batches, ["size"]):
            if asked is not held:
                yield from found()
                held, query_ids = asked, np.concatenate([names(r) for r in asked])
                queries, best = np.concatenate([numbers(r) for r in asked]), Best(len(query_ids), k)
            ids, matrix = names(row), numbers(row)
            own = np.flatnonzero(np.isin(ids, query_ids))
            for at in range(0, len(queries), STRIP):
                scores = products(queries[at : at + STRIP], matrix)
                query, column = np.nonzero(query_ids[at : at + STRIP, None] == ids[None, own])
                scores[query, own[column]] = NONE
                best.offer(np.arange(at, at + len(scores)), scores, ids)
        yield from found()

    asked, offered = _blocks(usable_vectors(queries)), _blocks(usable_vectors(vectors))
    dealt = beside(asked, offered, ["size"], F.length("ids") / 8, groups_of(vectors))
    tops = dealt.mapInArrow(select, "query_id long, vec_id long, score long")
    return merge(tops, ["query_id"], k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = read_table(spark, base, "embeddings").select("vec_id", "embedding")
    return nearest(vectors.where("vec_id % 50 = 0"), vectors)
