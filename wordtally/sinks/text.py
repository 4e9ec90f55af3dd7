"""Text output: one ``(word,cnt)`` line per result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.functions.formats import pair_text

_PAIR = r"(?s)^\((.*),(-?[0-9]+)\)$"


def pair_lines(counts: DataFrame) -> DataFrame:
    """Counts (word, cnt) as single-column text rows ``(word,cnt)``."""
    return counts.select(pair_text(F.col("word"), F.col("cnt")).alias("value"))


def write_pairs(counts: DataFrame, out: str) -> None:
    """Write counts as ``(word,cnt)`` lines to ``out``, replacing earlier output there.

    Lines end with ``\\n`` only, so a carriage return inside a word survives.
    """
    pair_lines(counts).write.mode("overwrite").option("lineSep", "\n").text(out)


def read_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``(word,cnt)`` lines back as (word, cnt); the count follows the last comma."""
    lines = spark.read.option("lineSep", "\n").text(folder)
    return lines.select(
        F.regexp_extract("value", _PAIR, 1).alias("word"),
        F.regexp_extract("value", _PAIR, 2).cast("long").alias("cnt"),
    )
