"""Approximate per-window statistics with bounded memory."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtally import _ship


def approx_distinct_per_window(tokens: DataFrame, time_col: str, size: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct tokens per tumbling window (HyperLogLog++, relative std ``rsd``).

    Sketches are merged map-side, so a window's task receives one sketch per
    input partition whatever the number of distinct words.
    """
    w = F.window(time_col, size)
    return (
        tokens.groupBy(w.alias("w"))
        .agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "distinct_words")
    )


#: Windows a task keeps summaries of; with more it hands them on and starts anew.
_WINDOWS_HELD = 50


def _frequent_items(k: int):
    """Mergeable frequent-items summaries of at most ``k`` words for each window a task meets.

    Batch counts are added to the running summary; when it exceeds ``k``
    entries, the (k+1)-th largest count is subtracted from all and
    non-positive entries are dropped.  Each estimate undercounts by at most
    n / (k + 1), n being the tokens of the window seen by the task.
    """

    def rows(summary: dict):
        for window, cur in summary.items():
            yield pd.DataFrame({"window_start": window, "word": cur.index.astype(object), "est": cur.to_numpy(dtype="int64")})

    def summarize(batches):
        summary: dict = {}
        for pdf in batches:
            if pdf.empty:
                continue
            counts = pdf.groupby(["window_start", "word"], sort=False).size()
            for window, part in counts.groupby(level=0, sort=False):
                cur = summary.get(window)
                add = part.droplevel(0)
                cur = add if cur is None else cur.add(add, fill_value=0)
                if len(cur) > k:
                    cut = cur.nlargest(k + 1).iloc[-1]
                    cur = cur[cur > cut] - cut
                summary[window] = cur
            if len(summary) > _WINDOWS_HELD:
                yield from rows(summary)
                summary = {}
        yield from rows(summary)

    return summarize


def frequent_words(tokens: DataFrame, time_col: str, size: str, counters: int) -> DataFrame:
    """Mergeable summaries of each window: window_start, word, est; a null word stands for all tokens.

    Summaries of any parts of the tokens may be put together and shortened
    again with :func:`merge_frequent`.
    """
    timed = tokens.select(F.window(time_col, size).start.alias("window_start"), "word")
    totals = timed.groupBy("window_start").agg(F.count(F.lit(1)).alias("est"))
    estimates = timed.mapInPandas(_frequent_items(counters), "window_start timestamp, word string, est long")
    return estimates.unionByName(totals.select("window_start", F.lit(None).cast("string").alias("word"), "est"))


def merge_frequent(summaries: DataFrame, counters: int) -> DataFrame:
    """One summary of at most ``counters`` words per window out of several.

    The estimates are added up, and the greatest one that has no place left is
    taken off all others. An estimate then undercounts by at most
    1/(counters+1) of the window's tokens, as that much is taken off
    ``counters`` + 1 words at once.
    """
    merged = summaries.groupBy("window_start", "word").agg(F.sum("est").alias("est"))
    largest = Window.partitionBy("window_start", F.col("word").isNull()).orderBy(F.desc("est"))
    cut = F.max(F.when(F.col("place") == counters + 1, F.col("est"))).over(
        Window.partitionBy("window_start", F.col("word").isNull()))
    return (
        merged.withColumn("place", F.row_number().over(largest))
        .withColumn("est", F.col("est") - F.coalesce(cut, F.lit(0)))
        .where("est > 0").select("window_start", "word", "est")
    )


def heavy_words(summaries: DataFrame, size: str, share: float, slack: float) -> DataFrame:
    """Words of merged summaries whose estimate reaches ``share * (1 - slack/2)`` of the window's tokens."""
    tokens = F.max(F.when(F.col("word").isNull(), F.col("est"))).over(Window.partitionBy("window_start"))
    return (
        summaries.withColumn("tokens", tokens)
        .where(F.col("word").isNotNull() & (F.col("est") >= F.col("tokens") * F.lit(share * (1 - slack / 2))))
        .select("window_start", (F.col("window_start") + F.expr(f"INTERVAL {size}")).alias("window_end"), "word")
    )


def check_counters(counters: int, share: float, slack: float) -> None:
    if 1.0 / (counters + 1) >= share * slack / 2:
        raise ValueError("counters too few for the requested share and slack")


def heavy_hitters(
    tokens: DataFrame,
    time_col: str,
    size: str,
    share: float = 0.01,
    slack: float = 0.5,
    counters: int = 1000,
) -> DataFrame:
    """Words with at least ``share`` of a window's tokens, found with bounded memory.

    Each task keeps a frequent-items summary of ``counters`` words per window;
    summaries are summed per (window, word), so an estimate undercounts by at
    most 1/(counters+1) of the window's tokens.  A word is reported when its
    estimate reaches ``share * (1 - slack/2)`` of the exact window total: every
    word at or above ``share`` is reported, none below ``share * (1 - slack)``,
    as long as 1/(counters+1) < share * slack / 2.
    """
    check_counters(counters, share, slack)
    summaries = frequent_words(tokens, time_col, size, counters).groupBy("window_start", "word").agg(F.sum("est").alias("est"))
    return heavy_words(summaries, size, share, slack)


_ship.by_value(sys.modules[__name__])
