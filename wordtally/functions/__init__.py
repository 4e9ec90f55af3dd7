"""Column expressions: tokenizing, line splitting, decoding and record formats."""

from wordtally.functions.text import (
    decode_utf8,
    document_lines,
    file_lines,
    tokens,
)
from wordtally.functions.formats import (
    ALERT_TEMPLATE,
    alert_message,
    kafka_key,
    kafka_value,
    key_count_text,
    pair_text,
    result_record_text,
)

__all__ = [
    "ALERT_TEMPLATE",
    "alert_message",
    "decode_utf8",
    "document_lines",
    "file_lines",
    "kafka_key",
    "kafka_value",
    "key_count_text",
    "pair_text",
    "result_record_text",
    "tokens",
]
