"""Threshold alerts over per-window counts.

For each word, in window order, a count strictly above the threshold is a
breach and joins the word's pending list; quiet windows leave the list
alone.  When the list holds more than ``times`` breaches, an alert fires with
them and the list is cleared.  Alerts are therefore disjoint runs of
``times + 1`` breaches; leftovers stay pending.

The batch forms below number each word's breaches with a window function.
Its partitions hold one row per window of a word, so their size is bounded
by the time span covered, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtally.functions.formats import alert_message


def threshold_breaches(counts: DataFrame, threshold: int) -> DataFrame:
    """Window counts strictly above ``threshold`` (equal is not a breach)."""
    return counts.where(F.col("cnt") > threshold)


def threshold_alerts(
    counts: DataFrame,
    threshold: int = 10,
    times: int = 2,
    key: str = "word",
    order: str = "window_end",
) -> DataFrame:
    """One row per fired alert: key, fired_at, message, breaches (counts in window order).

    ``fired_at`` is the ``order`` value of the breach that completed the run.
    """
    run = times + 1
    numbered = threshold_breaches(counts, threshold).withColumn(
        "n", F.row_number().over(Window.partitionBy(key).orderBy(order)) - 1
    )
    grouped = numbered.groupBy(key, F.floor(F.col("n") / run).alias("alert_no")).agg(
        F.count(F.lit(1)).alias("size"),
        F.max(order).alias("fired_at"),
        F.sort_array(F.collect_list(F.struct(F.col(order).alias("o"), F.col("cnt").alias("c")))).alias("items"),
    )
    return grouped.where(F.col("size") == run).select(
        key,
        "fired_at",
        alert_message(F.col(key), threshold, times).alias("message"),
        F.transform("items", lambda x: x["c"]).alias("breaches"),
    )


def alert_sources(counts: DataFrame, threshold: int = 10, times: int = 2) -> DataFrame:
    """Who sent the words that caused alerts: word, fired_at, producer, cnt and share, per alert and producer.

    ``counts`` holds word, window_end, producer and cnt; counts in rows that
    agree in the first three add up, so tokens may come one by one.  Which windows
    belong to an alert is only known once its last breach has come, so the
    counts per producer are joined to the windows of complete alerts.  ``cnt``
    covers all windows of the alert, and its shares sum to 1.
    """
    run = times + 1
    windows = threshold_breaches(counts.groupBy("word", "window_end").agg(F.sum("cnt").alias("cnt")), threshold)
    number = F.row_number().over(Window.partitionBy("word").orderBy("window_end")) - 1
    alert = Window.partitionBy("word", "alert_no")
    windows = (
        windows.withColumn("alert_no", F.floor(number / run))
        .select("word", "window_end", F.count(F.lit(1)).over(alert).alias("breaches"),
                F.max("window_end").over(alert).alias("fired_at"), F.sum("cnt").over(alert).alias("total"))
        .where(F.col("breaches") == run)
    )
    return (
        counts.join(windows, ["word", "window_end"])
        .groupBy("word", "fired_at", "producer")
        .agg(F.sum("cnt").alias("cnt"), F.first("total").alias("total"))
        .select("word", "fired_at", "producer", "cnt", (F.col("cnt") / F.col("total")).alias("share"))
    )


def pending_breaches(
    counts: DataFrame,
    threshold: int = 10,
    times: int = 2,
    key: str = "word",
    order: str = "window_end",
) -> DataFrame:
    """Add ``pending``: breaches awaiting an alert after each window, read before clearing.

    With ``b`` breaches so far, a breaching window shows ``(b - 1) % (times + 1) + 1``
    (so the breach that fires shows ``times + 1``) and a quiet one ``b % (times + 1)``.
    """
    run = times + 1
    so_far = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    b = F.count_if(F.col("cnt") > threshold).over(so_far)
    pending = F.when(F.col("cnt") > threshold, (b - 1) % run + 1).otherwise(b % run)
    return counts.withColumn("pending", pending.cast("int"))
