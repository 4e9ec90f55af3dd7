"""Printable and wire formats of results.

The texts below are the exact formats the word-count service has always
emitted, so downstream readers keep parsing them unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Alert text: word, then "exceeded threshold <T>, <N> times" in Chinese.
ALERT_TEMPLATE = "%s 超过指定阀值:%d,%d次"


def pair_text(word: Column, cnt: Column) -> Column:
    """``(word,cnt)``, the text form of a word and its count; no quoting."""
    return F.concat(F.lit("("), word, F.lit(","), cnt.cast("string"), F.lit(")"))


def key_count_text(word: Column, cnt: Column) -> Column:
    """`` key:word cnt:n`` with its leading space."""
    return F.concat(F.lit(" key:"), word, F.lit(" cnt:"), cnt.cast("string"))


def kafka_key(word: Column) -> Column:
    """Record key: the word as UTF-8 bytes."""
    return F.encode(word, "UTF-8")


def kafka_value(word: Column, cnt: Column) -> Column:
    """Record value: UTF-8 bytes of `` name:word value:n`` with its leading space."""
    return F.encode(
        F.concat(F.lit(" name:"), word, F.lit(" value:"), cnt.cast("string")), "UTF-8"
    )


def _or_null(col: Column) -> Column:
    return F.coalesce(col, F.lit("null"))


def result_record_text(id_: Column, name: Column, cnt: Column, update_time: Column) -> Column:
    """Printable result record; a null value prints as ``null``.

    ``update_time`` prints as ``yyyy-MM-dd HH:mm:ss.ffffff`` in UTC, whatever
    the session time zone.
    """
    utc = F.convert_timezone(F.current_timezone(), F.lit("UTC"), update_time.cast("timestamp_ntz"))
    return F.concat(
        F.lit("WordCntResultDo{id="),
        _or_null(id_.cast("string")),
        F.lit(", name='"),
        _or_null(name),
        F.lit("', cnt="),
        _or_null(cnt.cast("string")),
        F.lit(", update_time="),
        _or_null(F.date_format(utc, "yyyy-MM-dd HH:mm:ss.SSSSSS")),
        F.lit("}"),
    )


def alert_message(word: Column, threshold: int, times: int) -> Column:
    """Alert text naming the word, the threshold and the configured count."""
    return F.concat(word, F.lit(ALERT_TEMPLATE.replace("%s", "", 1) % (threshold, times)))
