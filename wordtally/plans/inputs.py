"""Shared first steps of the jobs: the tables turned into lines and tokens."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.operators.tokens import tokenize
from wordtally.sources.files import file_line_rows
from wordtally.sources.shared import document_line_rows, event_words
from wordtally.sources.tables import read_table
from wordtally.sources.topic import distinct_records, record_lines

MAIN_TOPIC = "feed.main"
SIDE_TOPIC = "feed.side"
# The moment at which store requests are answered.
STORE_AS_OF = datetime(2025, 3, 3, 1, 0, 0, tzinfo=timezone.utc)
# Word count alerts: a window count above THRESHOLD is a breach; more than TIMES
# pending breaches fire an alert.
THRESHOLD = 10
TIMES = 2


def topic_lines(spark: SparkSession, base: str, topics: tuple[str, ...] | None = (MAIN_TOPIC,)) -> DataFrame:
    """Lines of the distinct records of ``topics`` (all topics when None)."""
    return record_lines(distinct_records(read_table(spark, base, "topic_records"), topics))


def topic_tokens(spark: SparkSession, base: str, topics: tuple[str, ...] | None = (MAIN_TOPIC,)) -> DataFrame:
    """Tokens of the main topic: topic, partition, offset, timestamp, pos, word."""
    return tokenize(topic_lines(spark, base, topics), ["topic", "partition", "offset", "timestamp"])


def socket_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of the received TCP lines: received_at, conn_id, seq, pos, word."""
    return tokenize(read_table(spark, base, "socket_lines"), ["received_at", "conn_id", "seq"])


def inbox_lines(spark: SparkSession, base: str) -> DataFrame:
    """Numbered lines of the inbox files: file_id, line_no, line, modified_at."""
    return file_line_rows(read_table(spark, base, "text_files"), "modified_at")


def inbox_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of the inbox files: file_id, line_no, modified_at, pos, word."""
    return tokenize(inbox_lines(spark, base), ["file_id", "line_no", "modified_at"])


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster when the scan gives fewer tasks than cores.

    Wide rows such as whole documents may sit in a single row group; a
    round-robin repartition then lets tokenizing run on every core.  When the
    scan already has enough splits, as on large inputs, nothing changes.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of the shared documents: doc_id, word."""
    docs = spread(read_table(spark, base, "documents").select("doc_id", "text"))
    return tokenize(document_line_rows(docs), ["doc_id"], position=False)


def events_as_words(spark: SparkSession, base: str) -> DataFrame:
    """Shared events as words: event_id, ts, word = event_type."""
    return event_words(read_table(spark, base, "events"))


def count_col() -> F.Column:
    return F.count(F.lit(1)).alias("cnt")
