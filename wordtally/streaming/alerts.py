"""Busy-word alerts on a stream: window counts -> breaches -> stateful alert processor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.functions.formats import alert_message
from wordtally.streaming.state import ALERT_SCHEMA, BreachAlerts
from wordtally.streaming.windows import open_windows


def alerts_stream(counts: DataFrame, threshold: int = 10, times: int = 2) -> DataFrame:
    """Alerts from a stream of closed window counts (word, window_end, cnt).

    Only breaching windows reach the Python processor, whose state holds at
    most ``times`` pending counts per word.
    """
    breaches = counts.where(F.col("cnt") > threshold).select("word", "window_end", "cnt")
    fired = breaches.groupBy("word").transformWithStateInPandas(BreachAlerts(times), ALERT_SCHEMA, "Append", "None")
    return fired.select("word", "fired_at", alert_message(F.col("word"), threshold, times).alias("message"), "breaches")


def _operator(spark: SparkSession, checkpoint: str, name_part: str) -> int:
    meta = spark.read.format("state-metadata").load(checkpoint)
    rows = meta.where(F.col("operatorName").contains(name_part)).select("operatorId").distinct().collect()
    return int(rows[0][0])


def finish_alerts(spark: SparkSession, checkpoint: str, threshold: int = 10, times: int = 2) -> DataFrame:
    """Alerts completed by the windows still open when a finite replay ends.

    Reads the open window counts and each word's pending breaches from the
    checkpoint and continues the alert rule over them in batch.
    """
    run = times + 1
    opened = (
        open_windows(spark, checkpoint)
        .where(F.col("cnt") > threshold)
        .select("word", "window_end", "cnt")
    )
    pending = (
        spark.read.format("statestore")
        .option("operatorId", _operator(spark, checkpoint, "ransformWithState"))
        .option("stateVarName", "pending")
        .option("flattenCollectionTypes", "false")
        .load(checkpoint)
    )
    value_col = [f.name for f in pending.schema.fields if f.name not in ("key", "partition_id")][0]
    held = pending.select(
        F.col("key").getField(pending.schema["key"].dataType.fields[0].name).alias("word"),
        F.posexplode(F.col(value_col)).alias("n", "item"),
    ).select("word", "n", F.lit(None).cast("timestamp").alias("window_end"), F.col("item").getField("cnt").alias("cnt"))
    counts = held.groupBy("word").agg(F.count(F.lit(1)).alias("held"))
    new = (
        opened.join(counts, "word", "left")
        .withColumn(
            "n",
            F.coalesce("held", F.lit(0)) + F.row_number().over(Window.partitionBy("word").orderBy("window_end")) - 1,
        )
        .select("word", "n", "window_end", "cnt")
    )
    seq = held.unionByName(new)
    grouped = seq.groupBy("word", F.floor(F.col("n") / run).alias("alert_no")).agg(
        F.count(F.lit(1)).alias("size"),
        F.max("window_end").alias("fired_at"),
        F.sort_array(F.collect_list(F.struct("n", "cnt"))).alias("items"),
    )
    return grouped.where(F.col("size") == run).select(
        "word",
        "fired_at",
        alert_message(F.col("word"), threshold, times).alias("message"),
        F.transform("items", lambda x: x["cnt"]).alias("breaches"),
    )
