"""Near-duplicate vectors by cross-polytope hashing.

A vector is rotated by random signs and fast Hadamard transforms; its code is the axis, with sign,
that it then lies closest to. Two codes from two rotations make a table's bucket. Besides its own
bucket a vector is entered into the next best ones, so that close vectors meet although they fall on
different sides of a border. Vectors that meet are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.blobs import buckets_of
from wordtally.llm.components import connected_components
from wordtally.llm.hashing import PLACES, U, mix
from wordtally.llm.search import usable_vectors
from wordtally.sources.tables import read_table

TABLES = 6
#: Codes tried per rotation; a table has the square of this many buckets for each vector.
PROBES = 2
#: Vectors of a bucket compared at once on each side.
TILE = 1024


def rotate(rows: np.ndarray, seed: int) -> np.ndarray:
    """Random signs and a fast Hadamard transform, three times; the width is a power of two."""
    rng = np.random.default_rng(seed)
    for _ in range(3):
        rows = rows * rng.choice([-1.0, 1.0], rows.shape[1])
        step = 1
        while step < rows.shape[1]:
            pairs = rows.reshape(len(rows), -1, 2, step)
            rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(rows.shape)
            step *= 2
    return rows


def bucket_keys(rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """All bucket keys of each row: TABLES * PROBES ** 2 numbers that hold label, table and codes."""
    width = 1 << max(1, int(rows.shape[1] - 1).bit_length())
    rows = np.pad(rows, ((0, 0), (0, width - rows.shape[1])))
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)

    def codes(seed: int) -> np.ndarray:
        turned = rotate(rows, seed)
        best = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :PROBES]
        return (2 * best + (np.take_along_axis(turned, best, 1) > 0)).astype(U)

    keys = []
    for table in range(TABLES):
        a, b = codes(2 * table), codes(2 * table + 1)
        both = (a[:, :, None] * PLACES[1] + b[:, None, :] * PLACES[2]).reshape(len(rows), -1)
        keys.append(mix(both + U(table) * PLACES[3:4] + labels.astype(np.int64).view(U)[:, None] * PLACES[4] + U(width)))
    return np.concatenate(keys, axis=1).view(np.int64)


def _with_keys(vectors: DataFrame) -> DataFrame:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch["embedding"].offsets.to_numpy())
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                rows = part["embedding"].flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
                keys = bucket_keys(rows, part["label"].to_numpy())
                yield part.append_column("keys", pa.array(list(keys), pa.list_(pa.int64())))

    return vectors.mapInArrow(add, "id long, label long, embedding array<double>, copies long, keys array<long>")


def _compare(table: pa.Table, least: float) -> pa.Table:
    """Links within the tiles of a table: per vector, how many others it links with and one of them.

    A pair counts in the first of the buckets it shares only. The vector named beside the number is
    the smallest that the tile connects it to.
    """
    key, low, high, part = (table[c].to_numpy() for c in ("key", "low", "high", "part"))
    order = np.lexsort((high, low, key))
    ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
    sizes = np.diff(table["embedding"].combine_chunks().offsets.to_numpy())
    keys = np.sort(table["keys"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1), axis=1)
    values, ends = table["embedding"].combine_chunks().flatten().to_numpy(), np.cumsum(sizes)
    new = np.flatnonzero(np.r_[True, np.any([np.diff(c[order]) != 0 for c in (key, low, high)], axis=0)])
    found = []
    for start, end in zip(new, np.append(new, len(order))[1:], strict=True):
        tile = order[start:end]
        a, b = tile[part[tile] == low[tile[0]]], tile[part[tile] == high[tile[0]]]
        # A bucket holds vectors of one length only.
        rows = lambda t: values[ends[t][:, None] - sizes[t[0]] + np.arange(sizes[t[0]])[None, :]]
        if not len(a) or not len(b):
            continue
        left, right = rows(a), rows(b)
        close = (left @ right.T) / (_norms(left)[:, None] * _norms(right)[None, :]) >= least
        if low[tile[0]] == high[tile[0]]:
            close &= ids[a][:, None] < ids[b][None, :]
        i, j = np.nonzero(close)
        first = np.concatenate([_first_shared(keys[a[x]], keys[b[y]]) for x, y in _parts(i, j)]) == key[tile[0]]
        i, j = a[i[first]], b[j[first]]
        if len(i):
            found.append(_summary(i, j, ids, copies))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
    return pa.table(dict(zip(("a", "b", "links"), columns, strict=True)))


def _norms(rows: np.ndarray) -> np.ndarray:
    return np.sqrt((rows**2).sum(1))


def _parts(i: np.ndarray, j: np.ndarray, most: int = 1 << 14) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for at in range(0, max(1, len(i)), most):
        yield i[at : at + most], j[at : at + most]


def _first_shared(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The smallest number that each row of sorted ``x`` shares with the same row of ``y``."""
    shared = np.zeros(x.shape, bool)
    for c in range(y.shape[1]):
        shared |= x == y[:, c : c + 1]
    return x[np.arange(len(x)), shared.argmax(1)]


def _summary(i: np.ndarray, j: np.ndarray, ids: np.ndarray, copies: np.ndarray) -> tuple[np.ndarray, ...]:
    """Ids of the linked rows, the smallest id each is connected to, and its number of links."""
    rows, place = np.unique(np.r_[i, j], return_inverse=True)
    i, j = place[: len(i)], place[len(i) :]
    links = np.bincount(i, copies[rows[j]], len(rows)) + np.bincount(j, copies[rows[i]], len(rows))
    root = ids[rows].copy()
    while True:
        smaller = np.minimum(root[i], root[j])
        if (smaller == root[i]).all() and (smaller == root[j]).all():
            return ids[rows], root, links.astype(np.int64)
        np.minimum.at(root, i, smaller)
        np.minimum.at(root, j, smaller)


def similar_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """Group vectors with equal labels whose cosine is ``least`` or more.

    Returns one row per vec_id: vec_id, n_links (other vectors linked directly), component_id (the
    smallest vec_id reachable by links, itself included) and kept (whether that is its own). Null,
    zero and empty vectors, those with a null or non-finite component and those without a label link
    with nothing; so do vectors of different lengths. Of rows that share a vec_id one is used, and
    other columns are ignored. Equal vectors are compared with others as one, and large buckets in
    tiles. Hashing may miss a pair; with these numbers of tables and probes that is rare.
    """
    double = F.transform("embedding", lambda x: x.cast("double"))
    usable = (
        usable_vectors(vectors, "label").where(F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0))
        .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), double.alias("embedding"))
    )
    # A digest stands for the vector, so that equal ones need not be sorted by their components.
    usable = usable.withColumn("digest", F.md5(F.to_json(F.struct("label", "embedding")))).checkpoint()
    classes = usable.groupBy("digest").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")).checkpoint()
    first = classes.join(usable.withColumnRenamed("vec_id", "id"), ["digest", "id"])
    keyed = _with_keys(first.select("id", "label", "embedding", "copies")).checkpoint()

    posted = keyed.select("id", F.explode(F.array_distinct("keys")).alias("key"))
    full = posted.groupBy("key").count().where("count > 1").withColumn("parts", F.ceil(F.col("count") / TILE))
    met = posted.join(full, "key").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    tiles = met.withColumn("other", other).select(
        "id", "key", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))

    def compare(table: pa.Table) -> pa.Table:
        return _compare(table, least)

    # Many small tiles share a group, which spares most of the cost of starting one.
    group = F.pmod(F.xxhash64("key", "low", "high"), F.lit(4 * buckets_of(vectors)))
    links = (
        tiles.join(keyed, "id").select("id", "key", "part", "low", "high", "embedding", "copies", "keys", group.alias("group"))
        .groupBy("group").applyInArrow(compare, "a long, b long, links long").checkpoint()
    )
    groups = connected_components(links).withColumnRenamed("node", "id")
    totals = links.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    found = classes.join(groups, "id", "left").join(totals, "id", "left").select(
        "digest", F.coalesce("root", "id").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    component = F.coalesce("component", "vec_id")
    return (
        vectors.select(F.col("vec_id").cast("long")).distinct()
        .join(usable.select("vec_id", "digest").join(found, "digest"), "vec_id", "left")
        .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                (component == F.col("vec_id")).alias("kept"))
    )


def similar_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicates over the whole embeddings table."""
    return similar_vectors(read_table(spark, base, "embeddings"))
