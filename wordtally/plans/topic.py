"""Jobs over message-bus records (table ``topic_records``), batch forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.operators.alerts import pending_breaches as with_pending
from wordtally.operators.alerts import alert_sources as sources_of
from wordtally.operators.alerts import threshold_alerts, threshold_breaches as breaches_of
from wordtally.operators.audit import late_records as late_of
from wordtally.operators.audit import late_report, store_drift
from wordtally.operators.audit import redelivery_audit as audit_of
from wordtally.operators.counts import latest_per_key as latest_of
from wordtally.operators.counts import union_all, window_counts, word_totals
from wordtally.operators.scan import running_count as running_of
from wordtally.operators.sketches import approx_distinct_per_window, heavy_hitters
from wordtally.operators.tokens import drop_empty_names, keep_listed, pair_with_one, route_by_prefix, tokenize
from wordtally.operators.trends import rising_words
from wordtally.plans.inputs import (
    MAIN_TOPIC,
    THRESHOLD,
    TIMES,
    topic_lines,
    topic_tokens,
)
from wordtally.sources.tables import read_table
from wordtally.sources.topic import RECORD_COLUMNS, distinct_records, quarantine_records, record_lines


def decode_records(spark: SparkSession, base: str) -> DataFrame:
    """The main topic's records once each, value decoded to a text line."""
    return topic_lines(spark, base)


def quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Records of either topic with a null or non-UTF-8 value, with the reason."""
    return quarantine_records(distinct_records(read_table(spark, base, "topic_records")))


def redelivery_audit(spark: SparkSession, base: str) -> DataFrame:
    """Rows, distinct offsets and repeats per topic partition."""
    return audit_of(read_table(spark, base, "topic_records"))


def late_records(spark: SparkSession, base: str) -> DataFrame:
    """Records more than a minute behind earlier offsets of their partition."""
    return late_of(distinct_records(read_table(spark, base, "topic_records")))


def tokenize_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every token of the main topic with its record id and position."""
    return topic_tokens(spark, base).select("topic", "partition", "offset", "pos", "word")


def watch_word_filter(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of the main topic equal to a watched word."""
    kept = keep_listed(topic_tokens(spark, base), read_table(spark, base, "watch_words"))
    return kept.select("topic", "partition", "offset", "pos", "word")


def topic_word_totals(spark: SparkSession, base: str) -> DataFrame:
    """Token totals per topic, over both topics."""
    return word_totals(topic_tokens(spark, base, None), ["topic", "word"])


def running_count(spark: SparkSession, base: str) -> DataFrame:
    """For every token, occurrences of its word so far in (timestamp, partition, offset, pos) order.

    ``streams.stream_word_totals`` is its stream form: each batch gives the new totals of the words it changed.
    """
    tokens = topic_tokens(spark, base).select("timestamp", "partition", "offset", "pos", "word")
    counted = running_of(tokens, ["word"], ["timestamp", "partition", "offset", "pos"])
    return counted.select("partition", "offset", "pos", "word", "cnt")


def self_union_count(spark: SparkSession, base: str) -> DataFrame:
    """Token totals over the main topic's lines, the same lines again, and the TCP lines."""
    main = topic_lines(spark, base).select("line")
    sock = read_table(spark, base, "socket_lines").select("line")
    return word_totals(tokenize(union_all(main, main, sock), position=False))


def window_count(spark: SparkSession, base: str, size: str = "5 seconds") -> DataFrame:
    """Tokens per word per tumbling window of record time."""
    return window_counts(topic_tokens(spark, base), "timestamp", size)


def latest_per_key(spark: SparkSession, base: str, size: str = "8 seconds") -> DataFrame:
    """Each word's count in its latest window, as the stores keep it."""
    return latest_of(window_count(spark, base, size)).select("word", "cnt", "window_end")


def stamp_update_time(spark: SparkSession, base: str) -> DataFrame:
    """Each non-empty word's latest 8-second count as a result record stamped with the window end."""
    latest = drop_empty_names(latest_per_key(spark, base))
    return latest.select(
        F.lit(None).cast("long").alias("id"),
        F.col("word").alias("name"),
        "cnt",
        F.col("window_end").alias("update_time"),
    )


def threshold_breaches(spark: SparkSession, base: str) -> DataFrame:
    """30-second word counts above the threshold."""
    counts = window_count(spark, base, "30 seconds")
    return breaches_of(counts, THRESHOLD).select("word", "window_end", "cnt")


def pending_breaches(spark: SparkSession, base: str) -> DataFrame:
    """Breaches awaiting an alert after every 30-second word count."""
    counts = window_count(spark, base, "30 seconds")
    return with_pending(counts, THRESHOLD, TIMES).select("word", "window_end", "cnt", "pending")


def busy_word_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Alerts on words whose 30-second count exceeded the threshold a third time (batch form)."""
    return threshold_alerts(window_count(spark, base, "30 seconds"), THRESHOLD, TIMES)


def alert_sources(spark: SparkSession, base: str) -> DataFrame:
    """For every busy-word alert, the producers that sent the word and how much each contributed."""
    records = distinct_records(read_table(spark, base, "topic_records"), (MAIN_TOPIC,), columns=(*RECORD_COLUMNS, "key"))
    tokens = tokenize(record_lines(records, "key"), ["timestamp", "key"], position=False)
    # Counting per producer first would shuffle nearly every token once more, as few share word, window and producer.
    ones = pair_with_one(tokens.select("word", F.window("timestamp", "30 seconds").end.alias("window_end"), F.col("key").alias("producer")))
    # With the filter on all of them, both uses of the tokens read the same records, which are then shuffled once.
    return sources_of(ones.where("word IS NOT NULL AND window_end IS NOT NULL"), THRESHOLD, TIMES)


def trending_words(spark: SparkSession, base: str, size: str = "5 minutes") -> DataFrame:
    """The ten words that rose most in each window against the window before."""
    return rising_words(window_count(spark, base, size), size)


def store_drift_audit(spark: SparkSession, base: str) -> DataFrame:
    """Words whose count in the hash ``wordcount`` or the result table is missing or differs from a recount."""
    in_hash = read_table(spark, base, "kv_entries").where("key = 'wordcount'").select(F.col("field").alias("word"), F.col("value").alias("stored"))
    in_table = read_table(spark, base, "word_store").select(F.col("name").alias("word"), F.col("cnt").cast("string").alias("stored"))
    return store_drift(drop_empty_names(latest_per_key(spark, base)), {"hash": in_hash, "table": in_table})


def window_count_late_report(spark: SparkSession, base: str, delay: str = "1 minute") -> DataFrame:
    """Per 30-second window, the main-topic records that a watermark of ``delay`` would drop."""
    return late_report(topic_lines(spark, base), delay)


def watched_word_window_counts(spark: SparkSession, base: str) -> DataFrame:
    """5-second counts of watched words only."""
    kept = keep_listed(topic_tokens(spark, base), read_table(spark, base, "watch_words"))
    return window_counts(kept, "timestamp", "5 seconds")


def routed_window_counts(spark: SparkSession, base: str) -> DataFrame:
    """5-second counts split into the ``kafka_`` prefix branch and the rest."""
    routed = route_by_prefix(topic_tokens(spark, base), "kafka_")
    return window_counts(routed, "timestamp", "5 seconds", ["route", "word"]).select(
        "route", "window_start", "window_end", "word", "cnt"
    )


def approx_distinct_words(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct tokens per 5-minute window."""
    return approx_distinct_per_window(topic_tokens(spark, base), "timestamp", "5 minutes")


def heavy_hitter_words(spark: SparkSession, base: str) -> DataFrame:
    """Words holding at least 1% of a 10-minute window's tokens."""
    return heavy_hitters(topic_tokens(spark, base), "timestamp", "10 minutes", share=0.01)
