"""Text column expressions.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never send rows to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens(line: Column) -> Column:
    """Array of the tokens of ``line``, split on U+0020 only.

    Leading and inner empty tokens are kept, trailing ones are dropped; an
    empty line gives one empty token and a line of spaces gives none.  Tabs,
    no-break and ideographic spaces stay inside tokens.  A null line gives a
    null array, which ``explode`` turns into no rows.
    """
    trimmed = F.rtrim(line)
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def _drop_final_empty(parts: Column) -> Column:
    """Drop the empty element that follows a final line end."""
    return F.when(
        F.element_at(parts, -1) == "", F.slice(parts, F.lit(1), F.size(parts) - 1)
    ).otherwise(parts)


def file_lines(content: Column) -> Column:
    """Array of the lines of a file's ``content``.

    Lines end at ``\\n``; one ``\\r`` before it is dropped, a lone ``\\r``
    elsewhere stays.  There is no empty line after a final line end, and an
    empty file has no lines.  A byte-order mark stays in the first line.
    """
    parts = _drop_final_empty(F.split(content, "\n", -1))
    return F.transform(
        parts,
        lambda line: F.when(
            line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)
        ).otherwise(line),
    )


def document_lines(text: Column) -> Column:
    """Array of the lines of a document: ``text`` split on ``\\n``, nothing else removed."""
    return F.split(text, "\n", -1)


def decode_utf8(value: Column) -> Column:
    """Decode a binary value as UTF-8, each maximal invalid subpart becoming U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def is_utf8(value: Column) -> Column:
    """True when a binary value holds valid UTF-8."""
    return F.is_valid_utf8(value.cast("string"))
