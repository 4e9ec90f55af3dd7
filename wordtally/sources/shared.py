"""Shared tables used as word sources: documents and events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.functions.text import document_lines


def document_line_rows(documents: DataFrame) -> DataFrame:
    """One row per line of every document: doc_id, line; a null text gives none."""
    return documents.select("doc_id", F.explode(document_lines(F.col("text"))).alias("line"))


def event_words(events: DataFrame) -> DataFrame:
    """Events as words: event_id, ts, word = event_type; rows without ts or type skipped."""
    return events.where(F.col("ts").isNotNull() & F.col("event_type").isNotNull()).select(
        "event_id", "ts", F.col("event_type").alias("word")
    )
