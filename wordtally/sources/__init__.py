"""Where lines come from: bus records, inbox files, TCP lines and shared tables."""

from wordtally.sources.tables import read_table
from wordtally.sources.topic import (
    BUS_RECORD_SCHEMA,
    distinct_records,
    quarantine_records,
    record_lines,
    records_stream,
    subscribe,
)
from wordtally.sources.socket import SOCKET_LINE_SCHEMA, socket_lines_stream, socket_stream
from wordtally.sources.shared import document_line_rows, event_words

__all__ = [
    "BUS_RECORD_SCHEMA",
    "SOCKET_LINE_SCHEMA",
    "distinct_records",
    "document_line_rows",
    "event_words",
    "quarantine_records",
    "read_table",
    "record_lines",
    "records_stream",
    "socket_lines_stream",
    "socket_stream",
    "subscribe",
]
