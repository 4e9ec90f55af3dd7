"""Jobs over the inbox files (table ``text_files``), batch forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordtally.operators.counts import word_totals
from wordtally.operators.tokens import drop_empty_names, route_by_prefix as tag_routes
from wordtally.operators.tokens import select_route as only_route
from wordtally.operators.trends import keywords
from wordtally.plans.inputs import inbox_lines, inbox_tokens
from wordtally.sinks.latest import latest_in_hash
from wordtally.sinks.text import read_pairs, write_pairs
from wordtally.sources.tables import read_table
from wordtally.streaming.runner import run_folder


def text_file_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every inbox file as numbered lines: file_id, line_no, line."""
    return inbox_lines(spark, base).select("file_id", "line_no", "line")


def word_count(spark: SparkSession, base: str) -> DataFrame:
    """Total occurrences of every token over all inbox files: word, cnt."""
    return word_totals(inbox_tokens(spark, base))


def word_count_to_folder(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the inbox token totals as ``(word,cnt)`` text lines and return the totals.

    The output folder (a fresh one under the session's checkpoint folder by
    default) is replaced; the totals are read back from the lines written.
    """
    out = out or run_folder(spark, "word-count")
    totals = word_count(spark, base)
    write_pairs(totals, out)
    return read_pairs(spark, out)


def text_sink(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the inbox token totals as ``(word,cnt)`` lines to a folder and read the lines back."""
    out = out or run_folder(spark, "text-sink")
    write_pairs(word_count(spark, base), out)
    return spark.read.option("lineSep", "\n").text(out).withColumnRenamed("value", "line")


def route_by_prefix(spark: SparkSession, base: str) -> DataFrame:
    """Every inbox token tagged ``kafka`` when it starts with ``kafka_``, else ``local``."""
    return tag_routes(inbox_tokens(spark, base), "kafka_").select("file_id", "line_no", "pos", "word", "route")


def select_route(spark: SparkSession, base: str) -> DataFrame:
    """Totals of the inbox tokens routed to the ``kafka`` branch."""
    return word_totals(only_route(tag_routes(inbox_tokens(spark, base), "kafka_"), "kafka"))


def file_keywords(spark: SparkSession, base: str) -> DataFrame:
    """The ten words that best set each inbox file apart from the others."""
    tokens = inbox_tokens(spark, base).where("word <> ''")
    return keywords(tokens, read_table(spark, base, "text_files"))


def hash_upsert_totals(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """The store after writing the inbox token totals into hash ``wordcount``."""
    totals = drop_empty_names(word_count(spark, base)).persist()
    store = latest_in_hash(spark, f"{run or run_folder(spark, 'totals')}/store", read_table(spark, base, "kv_entries"))
    store.write(totals)
    totals.unpersist()
    return store.table.read()
