"""Column expressions that turn raw access-log lines into typed fields and back.

A well-formed line is ``<ip> <epoch-ms> <url>`` with single spaces. Tokens after
the URL are allowed and ignored. Everything here is a plain Catalyst expression,
so parsing runs inside whole-stage codegen next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parse error labels. A missing field wins over a bad timestamp.
MISSING_FIELD = "missing_field"
BAD_TIMESTAMP = "bad_timestamp"

# Epoch milliseconds of 0001-01-01T00:00:00.000Z and 9999-12-31T23:59:59.999Z,
# the range a timestamp column can hold.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999

# An optionally signed run of ASCII digits and nothing else; \z so that a
# trailing line break does not slip through.
_INTEGER_TOKEN = r"^[+-]?[0-9]+\z"

# A date and time in whole seconds with a numeric offset.
_ISO_TIME = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
             r"[+-][0-9]{2}:[0-9]{2}\z")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_tokens(value: Column | str) -> Column:
    """Split a line at single spaces after dropping trailing spaces.

    Only U+0020 is stripped; tabs and carriage returns stay in the tokens.
    Adjacent spaces give empty tokens and an empty line is one empty token.
    Only the first three tokens matter, so the split stops after the third
    space and the rest of a long line is never scanned for separators.
    """
    return F.split(F.rtrim(_col(value)), " ", 4)


def epoch_ms_token(token: Column) -> Column:
    """Read a token as epoch milliseconds, or null when it is not a plain
    signed integer that fits in 64 bits and lies within years 1 to 9999."""
    ms = F.when(token.rlike(_INTEGER_TOKEN), token.try_cast("long"))
    return F.when(ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS), ms)


def parse_line(value: Column | str) -> Column:
    """Parse one line into ``struct<ip, event_ms, event_time, url, error>``.

    ``error`` is ``missing_field`` when the line is null or has fewer than three
    tokens, else ``bad_timestamp`` when the time token is not usable, else null.
    Fields that are present are returned even on a bad line.
    """
    value = _col(value)
    tokens = line_tokens(value)
    ms = epoch_ms_token(F.get(tokens, 1))
    error = (
        F.when(value.isNull() | (F.size(tokens) < 3), F.lit(MISSING_FIELD))
        .when(ms.isNull(), F.lit(BAD_TIMESTAMP))
    )
    return F.struct(
        F.get(tokens, 0).alias("ip"),
        ms.alias("event_ms"),
        F.when(ms.isNotNull(), F.timestamp_millis(ms)).alias("event_time"),
        F.get(tokens, 2).alias("url"),
        error.alias("error"),
    )


def parse_production_line(value: Column | str) -> Column:
    """Parse ``<ip> <time> <url> <host> <status> "<agent>"`` into ``struct<ip, event_ms,
    url, host, http_status, http_user_agent>``, or null when a line is not of that form.

    The time is ISO 8601 in whole seconds with a numeric offset. The agent may hold
    spaces and quotes.
    """
    fields = F.split(F.rtrim(_col(value)), " ", 6)
    time, status, agent = F.get(fields, 1), F.get(fields, 4), F.get(fields, 5)
    ms = F.when(time.rlike(_ISO_TIME), F.unix_millis(time.try_cast("timestamp")))
    fits = (
        ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS)
        & status.rlike(r"^[0-9]{3}\z")
        & (F.get(fields, 0) != "") & (F.get(fields, 2) != "") & (F.get(fields, 3) != "")
        & agent.startswith('"') & agent.endswith('"') & (F.length(agent) >= 2)
    )
    return F.when(fits, F.struct(
        F.get(fields, 0).alias("ip"),
        ms.alias("event_ms"),
        F.get(fields, 2).alias("url"),
        F.get(fields, 3).alias("host"),
        status.alias("http_status"),
        F.substr(agent, F.lit(2), F.length(agent) - 2).alias("http_user_agent"),
    ))


def endpoint_of(url: Column | str) -> Column:
    """A URL's part before ``?`` or ``#``, with ``{id}`` for every all-digit segment."""
    path = F.regexp_extract(_col(url), r"^[^?#]*", 0)
    return F.regexp_replace(path, r"(?<![^/])[0-9]+(?![^/])", "{id}")


def format_line(ip: Column | str, event_ms: Column | str, url: Column | str) -> Column:
    """The canonical line ``ip + ' ' + epoch-ms + ' ' + url``; the inverse of
    :func:`parse_line` for every event whose URL is not empty."""
    return F.concat(_col(ip), F.lit(" "), _col(event_ms).cast("string"), F.lit(" "), _col(url))


def decode_utf8(value: Column | str) -> Column:
    """Decode bytes as UTF-8, each invalid sequence becoming U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))
