"""Moving many small numbers through a shuffle as packed bytes, and sparing texts from one."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.llm.hashing import U

#: 64-bit words in a table of marked ids; its size bounds the broadcast to about a megabyte.
MARK_WORDS = 1 << 16


def buckets_of(documents: DataFrame) -> int:
    """Buckets to deal packed numbers into: as many as the session has shuffle partitions."""
    return max(8, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each hash, by its upper half."""
    return ((hashes >> U(32)) * U(buckets)) >> U(32)


def pack(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per bucket with its values of every column as bytes."""
    order = np.argsort(buckets, kind="stable")
    names, starts = np.unique(buckets[order], return_index=True)
    ends = np.append(starts, len(order))[1:]

    def cut(column: np.ndarray) -> pa.Array:
        column = column[order]
        return pa.array([column[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary())

    return pa.RecordBatch.from_arrays(
        [pa.array(names.astype(np.int64)), *map(cut, columns.values())], names=["bucket", *columns])


def unpack(table: pa.Table, column: str, kind: type) -> np.ndarray:
    """All values of a packed column."""
    return np.frombuffer(b"".join(table[column].to_pylist()), kind)


def marked(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """``rows`` with a column ``marked``: false means that ``key`` is surely not in ``ids``.

    Rows that are not marked can stay out of a join with ``ids``, so their texts need not move.
    The marks are bits in a table of fixed size; with very many ids most rows are marked.
    """
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(64 * MARK_WORDS))
    word, bit = F.floor(slot / 64), (slot % 64).cast("int")
    bits = ids.select(word.alias("_word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("bit"))
    bits = bits.groupBy("_word").agg(F.bit_or("bit").alias("_bits"))
    hit = F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))
    return rows.join(F.broadcast(bits), word == F.col("_word"), "left").withColumn("marked", hit).drop("_word", "_bits")
