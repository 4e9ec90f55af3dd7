"""Words that stand out: against the window before, or against other files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtally.operators.counts import word_totals


def best_words(scored: DataFrame, group: str, score: str, most: int) -> DataFrame:
    """Add ``place`` (from 1) and keep the ``most`` rows with the greatest ``score`` of every group.

    Equal scores go to the word that comes first in UTF-8 byte order.  Spark
    keeps only the best rows of each task before the shuffle, so a group that
    holds most words doesn't meet in one task.
    """
    order = Window.partitionBy(group).orderBy(F.desc(score), "word")
    return scored.where(F.col(score) > 0).withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)


def rising_words(counts: DataFrame, size: str, most: int = 10) -> DataFrame:
    """The words whose count rose most in each window against the window directly before.

    ``counts`` holds one row per window of length ``size`` and word.  A word
    that the window before lacks rose from 0.  Windows without any word in the
    window before give no rows.  Columns: window_start, window_end, place,
    word, cnt, rise.
    """
    following = (F.col("window_start") + F.expr(f"INTERVAL {size}")).alias("window_start")
    before = counts.select(following, "word", F.col("cnt").alias("cnt_before"))
    risen = (
        counts.join(before.select("window_start").distinct(), "window_start", "left_semi")
        .join(before, ["window_start", "word"], "left")
        .withColumn("rise", F.col("cnt") - F.coalesce("cnt_before", F.lit(0)))
    )
    return best_words(risen, "window_start", "rise", most).select("window_start", "window_end", "place", "word", "cnt", "rise")


def keywords(tokens: DataFrame, files: DataFrame, most: int = 10) -> DataFrame:
    """The words that best set each file apart: frequent in it and found in few others.

    A word's score is its occurrences in the file times ln(files / files that
    hold it), rounded to six decimals; a word of all files scores 0 and is
    left out.  ``tokens`` has file_id and word, ``files`` one row per file.
    Columns: file_id, place, word, cnt, files, score.
    """
    in_file = word_totals(tokens, ["file_id", "word"])
    holding = in_file.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    total = files.agg(F.count(F.lit(1))).scalar()
    scored = in_file.join(holding, "word").withColumn("score", F.round(F.col("cnt") * F.log(total / F.col("files")), 6))
    return best_words(scored, "file_id", "score", most).select("file_id", "place", "word", "cnt", "files", "score")
