"""Counting operators: totals, tumbling-window counts, latest window per key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(*frames: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates and self-unions are kept."""
    return reduce(DataFrame.unionByName, frames)


def word_totals(tokens: DataFrame, keys: Sequence[str] = ("word",)) -> DataFrame:
    """One row per ``keys``: ``cnt`` = number of tokens.

    Planned as a partial aggregate before the shuffle and a final one after,
    so a very common word is summed map-side and does not skew the shuffle.
    """
    return tokens.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt"))


def window_counts(
    tokens: DataFrame,
    time_col: str,
    size: str,
    keys: Sequence[str] = ("word",),
    watermark: str | None = None,
) -> DataFrame:
    """Tokens per epoch-aligned, half-open tumbling window of ``time_col`` and ``keys``.

    Columns: window_start, window_end, the keys, cnt.  Windows exist only for
    keys seen in them.  On a stream, ``watermark`` is the allowed lateness:
    each window is emitted once, in append mode, when the watermark passes it.
    """
    if watermark is not None:
        tokens = tokens.withWatermark(time_col, watermark)
    return (
        tokens.groupBy(F.window(time_col, size).alias("w"), *keys)
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            *keys,
            "cnt",
        )
    )


def assign_window(tokens: DataFrame, time_col: str, size: str) -> DataFrame:
    """Add window_start and window_end of the tumbling window holding ``time_col``.

    A time on a boundary opens the next window.
    """
    w = F.window(time_col, size)
    return tokens.withColumn("window_start", w.start).withColumn("window_end", w.end)


def latest_per_key(counts: DataFrame, key: str = "word", order: str = "window_end") -> DataFrame:
    """Each key's count in its latest window, the value a store keeps after overwrites.

    ``max_by`` is a partial aggregate, so hot keys are combined map-side.
    """
    return counts.groupBy(key).agg(
        F.max_by("cnt", order).alias("cnt"), F.max(order).alias(order)
    )
