"""Jobs over the shared ``documents`` and ``events`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.operators.alerts import pending_breaches, threshold_alerts
from wordtally.operators.counts import latest_per_key, window_counts, word_totals
from wordtally.operators.scan import running_count
from wordtally.operators.tokens import keep_words, route_by_prefix
from wordtally.plans.inputs import THRESHOLD, TIMES, document_tokens, events_as_words

# Words kept by the allow-list count.
ALLOWED_WORDS = ("the", "of", "and")


def document_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Total occurrences of every token over all document lines."""
    return word_totals(document_tokens(spark, base))


def document_allow_list_count(spark: SparkSession, base: str) -> DataFrame:
    """Totals of the allow-listed words only."""
    return word_totals(keep_words(document_tokens(spark, base), ALLOWED_WORDS))


def document_prefix_route_count(spark: SparkSession, base: str) -> DataFrame:
    """Tokens and distinct tokens of the ``de`` prefix branch and of the rest.

    Distinct words are counted after a (route, word) aggregate, so common
    words are combined map-side before any shuffle.
    """
    routed = route_by_prefix(document_tokens(spark, base), "de")
    per_word = word_totals(routed, ["route", "word"])
    return per_word.groupBy("route").agg(
        F.sum("cnt").cast("long").alias("tokens"), F.count(F.lit(1)).alias("words")
    )


def event_type_running_count(spark: SparkSession, base: str) -> DataFrame:
    """For every event, events of its type so far in (ts, event_id) order."""
    return running_count(events_as_words(spark, base), ["word"], ["ts", "event_id"]).select(
        "event_id", "ts", "word", "cnt"
    )


def event_type_window_count(spark: SparkSession, base: str) -> DataFrame:
    """Events per type per 30-second window."""
    return window_counts(events_as_words(spark, base), "ts", "30 seconds")


def _daily(spark: SparkSession, base: str) -> DataFrame:
    return window_counts(events_as_words(spark, base), "ts", "1 day")


def event_type_day_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Alerts on event types whose daily count exceeded 10 a third time since the last alert."""
    return threshold_alerts(_daily(spark, base), THRESHOLD, TIMES)


def event_type_latest_count(spark: SparkSession, base: str) -> DataFrame:
    """Each event type's count in its latest 30-second window."""
    return latest_per_key(event_type_window_count(spark, base)).select("word", "window_end", "cnt")


def event_type_pending_breaches(spark: SparkSession, base: str) -> DataFrame:
    """Breaches of 10 awaiting an alert after every daily count of each event type."""
    return pending_breaches(_daily(spark, base), THRESHOLD, TIMES).select("word", "window_end", "cnt", "pending")
