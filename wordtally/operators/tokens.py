"""Token-level operators: tokenize, pair, filter and route."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.functions.text import tokens as token_array
from wordtally.operators.joins import semi_join_small


def tokenize(lines: DataFrame, carry: Sequence[str] = (), line: str = "line", position: bool = True) -> DataFrame:
    """One row per token of ``line``: the ``carry`` columns, ``pos`` (0-based) and ``word``.

    Splits on U+0020 only; see :func:`wordtally.functions.tokens`.
    """
    arr = token_array(F.col(line))
    if position:
        return lines.select(*carry, F.posexplode(arr).alias("pos", "word"))
    return lines.select(*carry, F.explode(arr).alias("word"))


def pair_with_one(tokens: DataFrame) -> DataFrame:
    """Add ``cnt`` = 1 to every token, the unit a sum counts."""
    return tokens.withColumn("cnt", F.lit(1).cast("long"))


def keep_words(tokens: DataFrame, words: Iterable[str], col: str = "word") -> DataFrame:
    """Keep tokens equal to one of ``words`` exactly (case and spaces matter)."""
    return tokens.where(F.col(col).isin(list(words)))


def keep_listed(tokens: DataFrame, listed: DataFrame, col: str = "word", listed_col: str = "word") -> DataFrame:
    """Keep tokens equal to a word of the ``listed`` table; repeats in the list keep a token once."""
    allow = listed.select(F.col(listed_col).alias(col)).where(F.col(col).isNotNull()).distinct()
    return semi_join_small(tokens, allow, col)


def route_by_prefix(
    tokens: DataFrame, prefix: str, match: str = "kafka", other: str = "local", col: str = "word"
) -> DataFrame:
    """Add ``route``: ``match`` when the token starts with ``prefix`` exactly, else ``other``.

    The comparison is literal and case-sensitive (an ``_`` is not a wildcard).
    """
    return tokens.withColumn(
        "route", F.when(F.col(col).startswith(prefix), F.lit(match)).otherwise(F.lit(other))
    )


def select_route(tokens: DataFrame, name: str) -> DataFrame:
    """Keep one tagged branch of :func:`route_by_prefix`."""
    return tokens.where(F.col("route") == name)


def drop_empty_names(df: DataFrame, col: str = "word") -> DataFrame:
    """Drop null and empty names before storing; whitespace-only names stay."""
    return df.where(F.length(F.col(col)) > 0)
