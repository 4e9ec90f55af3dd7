"""Jobs over lines received over TCP (table ``socket_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.functions.formats import kafka_key, kafka_value, key_count_text, pair_text
from wordtally.operators.alerts import threshold_alerts
from wordtally.operators.counts import assign_window as with_window
from wordtally.operators.counts import window_counts, word_totals
from wordtally.operators.tokens import drop_empty_names as without_empty
from wordtally.operators.tokens import pair_with_one
from wordtally.plans.inputs import THRESHOLD, TIMES, socket_tokens


def totals(spark: SparkSession, base: str) -> DataFrame:
    """Total occurrences of every token of the TCP lines: word, cnt."""
    return word_totals(socket_tokens(spark, base))


def format_pair(spark: SparkSession, base: str) -> DataFrame:
    """Each token total as the text ``(word,cnt)``: word, line."""
    t = totals(spark, base)
    return t.select("word", pair_text(F.col("word"), F.col("cnt")).alias("line"))


def format_key_count(spark: SparkSession, base: str) -> DataFrame:
    """Each token total as `` key:word cnt:n``: word, line."""
    t = totals(spark, base)
    return t.select("word", key_count_text(F.col("word"), F.col("cnt")).alias("line"))


def format_kafka_record(spark: SparkSession, base: str) -> DataFrame:
    """Each token total as a bus record: key (word bytes), value (labelled bytes)."""
    t = totals(spark, base)
    return t.select(kafka_key(F.col("word")).alias("key"), kafka_value(F.col("word"), F.col("cnt")).alias("value"))


def to_result_record(spark: SparkSession, base: str) -> DataFrame:
    """Token totals shaped as result records with empty id and update time."""
    t = totals(spark, base)
    return t.select(
        F.lit(None).cast("long").alias("id"),
        F.col("word").alias("name"),
        "cnt",
        F.lit(None).cast("timestamp").alias("update_time"),
    )


def drop_empty_names(spark: SparkSession, base: str) -> DataFrame:
    """Token totals without the empty token, as the stores keep them."""
    return without_empty(totals(spark, base))


def token_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Every token as a (word, 1) pair: conn_id, seq, pos, word, cnt."""
    return pair_with_one(socket_tokens(spark, base)).select("conn_id", "seq", "pos", "word", "cnt")


def assign_window(spark: SparkSession, base: str) -> DataFrame:
    """Every token with its 15-second window."""
    return with_window(socket_tokens(spark, base), "received_at", "15 seconds").select(
        "conn_id", "seq", "pos", "word", "window_start", "window_end"
    )


def window_count(spark: SparkSession, base: str, size: str = "15 seconds") -> DataFrame:
    """Tokens per word and tumbling window of arrival time (batch form)."""
    return window_counts(socket_tokens(spark, base), "received_at", size)


def threshold_alert(spark: SparkSession, base: str) -> DataFrame:
    """Alerts on words whose 30-second count exceeded 10 three times since their last alert."""
    counts = window_counts(socket_tokens(spark, base), "received_at", "30 seconds")
    return threshold_alerts(counts, THRESHOLD, TIMES)
