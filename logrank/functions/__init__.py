"""Column expressions: line parsing and formatting, time arithmetic, reports."""

from logrank.functions.parsing import (
    BAD_TIMESTAMP,
    MISSING_FIELD,
    decode_utf8,
    epoch_ms_token,
    format_line,
    line_tokens,
    parse_line,
)
from logrank.functions.timeutil import HOUR_MS, MINUTE_MS, duration_ms, window_end_ms

__all__ = [
    "BAD_TIMESTAMP",
    "HOUR_MS",
    "MINUTE_MS",
    "MISSING_FIELD",
    "decode_utf8",
    "duration_ms",
    "epoch_ms_token",
    "format_line",
    "line_tokens",
    "parse_line",
    "window_end_ms",
]
