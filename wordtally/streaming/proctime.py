"""Counts per window of wall-clock arrival time, fired by timers.

Rows carry no time of their own here: each is counted in the window of the
processing time at which its micro-batch ran, and a processing-time timer
emits the window when it ends, even if no more data arrives.

Words are counted within each task before the shuffle, and the counts are kept
in groups of words: state and timers cost a call each, so a timer per word
would take most of the time.
"""

from __future__ import annotations

import sys

import time
from datetime import datetime
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType, TimestampType

from wordtally import _ship

WINDOW_COUNT_SCHEMA = StructType(
    [
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
        StructField("word", StringType()),
        StructField("cnt", LongType()),
    ]
)
#: Groups of words; part of what a checkpoint holds.
GROUPS = 1024
#: Rows that a task holds before it sums them up.
HELD_ROWS = 1_000_000


def _summed(parts: list[pa.Table]) -> pa.Table:
    """One row per word of ``parts``: word and cnt."""
    return pa.concat_tables(parts).group_by("word").aggregate([("cnt", "sum")]).rename_columns(["word", "cnt"])


def count_in_task(batches: Iterable[pa.RecordBatch], held_rows: int = HELD_ROWS) -> Iterator[pa.RecordBatch]:
    """Sum ``cnt`` per word; a word may come several times when there are very many different ones."""
    parts, rows = [], 0
    for batch in batches:
        parts.append(pa.table({"word": batch["word"], "cnt": batch["cnt"]}))
        rows += batch.num_rows
        if rows >= held_rows:
            parts = [_summed(parts)]
            rows = parts[0].num_rows
            if rows >= held_rows // 2:
                yield from parts[0].to_batches()
                parts, rows = [], 0
    if parts:
        yield from _summed(parts).to_batches()


def _pack(counts: pd.DataFrame) -> bytes:
    table = pa.Table.from_pandas(counts, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _unpack(packed: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(packed).read_all().to_pandas()


class ProcessingTimeWindowCount(StatefulProcessor):
    """Per group of words: their counts in each open arrival-time window, emitted by a timer at the window's end."""

    def __init__(self, size_ms: int) -> None:
        self.size_ms = size_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.counts = handle.getMapState(
            "counts", StructType([StructField("start", LongType())]), StructType([StructField("packed", BinaryType())])
        )

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        now = timerValues.getCurrentProcessingTimeInMs()
        start = now - now % self.size_ms
        parts = [chunk[["word", "cnt"]] for chunk in rows]
        if self.counts.containsKey((start,)):
            parts.append(_unpack(self.counts.getValue((start,))[0]))
        summed = pd.concat(parts).groupby("word", as_index=False, sort=False)["cnt"].sum()
        self.counts.updateValue((start,), (_pack(summed),))
        self.handle.registerTimer(start + self.size_ms)
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        end = expiredTimerInfo.getExpiryTimeInMs()
        start = end - self.size_ms
        if not self.counts.containsKey((start,)):
            return
        counts = _unpack(self.counts.getValue((start,))[0])
        self.counts.removeKey((start,))
        counts.insert(0, "window_start", pd.Timestamp(start, unit="ms"))
        counts.insert(1, "window_end", pd.Timestamp(end, unit="ms"))
        yield counts

    def close(self) -> None:
        pass


def processing_time_counts(tokens: DataFrame, size_ms: int) -> DataFrame:
    """Word counts per arrival-time window of ``size_ms``, from a stream of tokens."""
    ones = tokens.select("word", F.lit(1).cast("long").alias("cnt"))
    counts = ones.mapInArrow(count_in_task, "word string, cnt long")
    grouped = counts.withColumn("words", F.pmod(F.xxhash64("word"), F.lit(GROUPS)).cast("int")).groupBy("words")
    return grouped.transformWithStateInPandas(ProcessingTimeWindowCount(size_ms), WINDOW_COUNT_SCHEMA, "Append", "ProcessingTime")


def _epoch(iso: str) -> float:
    return datetime.fromisoformat(iso.replace("Z", "+00:00")).timestamp()


def run_until_fired(
    tokens: DataFrame,
    out: str,
    checkpoint: str,
    size_ms: int,
    trigger: str = "1 second",
    idle_s: float | None = None,
    timeout_s: float | None = None,
):
    """Run the timer-fired counts until the input is processed and its windows have fired.

    Timers keep the query busy with no-data batches, so instead of waiting
    for it to go idle this waits until the source has no more data, then for
    the open windows to end and fire. With ``timeout_s`` it raises
    ``TimeoutError`` when that takes longer.
    """
    query = (
        processing_time_counts(tokens, size_ms)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=trigger)
        .start(out)
    )
    deadline = time.monotonic() + (float("inf") if timeout_s is None else timeout_s)

    def check() -> None:
        if query.exception() is not None:
            raise query.exception()
        if time.monotonic() > deadline:
            raise TimeoutError("the input was not processed in time")

    try:
        while True:
            check()
            if query.lastProgress is not None and not query.status["isDataAvailable"]:
                break
            time.sleep(0.5)
        # Every row was stamped before now, so its window ends by fire_at; wait for a
        # batch that ran after that moment, which has fired all those timers.
        fire_at = time.time() + size_ms / 1000 + (idle_s or 0)
        while True:
            check()
            progress = query.lastProgress
            if progress is not None and _epoch(progress["timestamp"]) > fire_at:
                break
            time.sleep(0.5)
    finally:
        query.stop()
    return query


_ship.by_value(sys.modules[__name__])
