"""Delivery checks on bus records: repeats, late records, bad values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.operators.counts import union_all
from wordtally.operators.scan import prior_max


def redelivery_audit(records: DataFrame) -> DataFrame:
    """Per (topic, partition): rows, distinct offsets, repeats and the offset range.

    The distinct count is planned as an aggregate on (topic, partition,
    offset) first, so a busy partition spreads over many tasks.
    """
    return (
        records.groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("offset").alias("records"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
        )
        .select(
            "topic",
            "partition",
            "rows",
            "records",
            (F.col("rows") - F.col("records")).alias("repeats"),
            "min_offset",
            "max_offset",
        )
    )


def late_records(records: DataFrame, lag_seconds: float = 60.0, partitions: int | None = None) -> DataFrame:
    """Records whose timestamp lags more than ``lag_seconds`` behind earlier offsets of their partition.

    ``records`` must hold each (topic, partition, offset) once.  The greatest
    earlier timestamp comes from :func:`wordtally.operators.scan.prior_max`,
    which splits a busy partition over many tasks.
    """
    micros = records.select("topic", "partition", "offset", "timestamp", F.unix_micros("timestamp").alias("us"))
    scanned = prior_max(micros, ["topic", "partition"], ["offset"], "us", "prior_us", partitions)
    behind = (F.col("prior_us") - F.col("us")) / 1_000_000
    return scanned.where(behind > lag_seconds).select(
        "topic", "partition", "offset", "timestamp", behind.cast("double").alias("behind_seconds")
    )


def late_report(records: DataFrame, delay: str = "1 minute", size: str = "30 seconds") -> DataFrame:
    """Per window, how many records a watermark of ``delay`` would drop.

    ``records`` must hold each (topic, partition, offset) once.  At a record,
    the watermark is the greatest timestamp among earlier offsets of its
    partition, minus ``delay``; the record is dropped when its window ends at
    or before that.  Columns: window_start, window_end, records, dropped.
    """
    micros = records.select("topic", "partition", "offset", "timestamp", F.unix_micros("timestamp").alias("us"))
    scanned = prior_max(micros, ["topic", "partition"], ["offset"], "us", "prior_us")
    w = F.window("timestamp", size)
    watermark = F.timestamp_micros("prior_us") - F.expr(f"INTERVAL {delay}")
    return scanned.select(w.start.alias("window_start"), w.end.alias("window_end"), watermark.alias("watermark")).groupBy(
        "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("window_end") <= F.col("watermark")).alias("dropped"))


def store_drift(latest: DataFrame, stores: dict[str, DataFrame]) -> DataFrame:
    """Words whose stored count is missing or differs from a recount.

    ``latest`` has one row (word, cnt) per word; each store has rows (word,
    stored) with the value as text, which may repeat.  Returns store, word,
    expected and stored: one row per differing value, and one with a null
    value for a word that the store lacks.
    """
    expected = latest.select("word", F.col("cnt").alias("expected"))
    found = [
        expected.join(rows.select("word", "stored").distinct(), "word", "left")
        .where(~F.col("stored").eqNullSafe(F.col("expected").cast("string")))
        .select(F.lit(name).alias("store"), "word", "expected", "stored")
        for name, rows in stores.items()
    ]
    return union_all(*found)
