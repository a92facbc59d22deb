"""Column expressions for the web access-log grammar.

A well-formed line is nine fields separated by single spaces::

    CLIENT IDENT USER [TIME OFFSET] "REQUEST" STATUS SIZE "REFERRER" "AGENT"

All expressions are JVM-side (regular expressions, casts and string tests), so
they stay inside whole-stage code generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whole-line log grammar, anchored at both ends (``\z`` so that a trailing
# newline is not accepted).  Groups: 1 client, 2 ident, 3 user, 4 time,
# 5 offset, 6 request, 7 status, 8 size, 9 referrer, 10 agent.  The request is
# the shortest non-empty quoted text that lets the rest of the line match, so
# it may itself contain quotes; referrer and agent may not.
LOG_LINE_PATTERN = (
    r"(?s)^(ip[0-9]+) (\S+) (\S+) \[([A-Za-z0-9_:/]+)\s([+-][0-9]{4})\] "
    r'"(.+?)" ([0-9]{3}) (\S+) "([^"]*)" "([^"]+)"\z'
)

_GROUPS = {
    "ip": 1,
    "ident": 2,
    "user": 3,
    "time": 4,
    "offset": 5,
    "request": 6,
    "status": 7,
    "size": 8,
    "referrer": 9,
    "agent": 10,
}

# A size token counts as a byte count when it is an optional sign followed by
# ASCII decimal digits; anything else (``-``, ``1.0``, ``7e2``) is worth 0.
_INTEGER_TOKEN = r"^[+-]?[0-9]+\z"

# Log time as written by the server: dd/Mon/yyyy:HH:MM:SS with English month
# abbreviations.
_LOG_TIME_SHAPE = (
    r"^[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}"
    r":[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def log_field(value: Column | str, field: str) -> Column:
    """Extract one grammar field from a raw line ('' when the line does not match)."""
    return F.regexp_extract(_col(value), LOG_LINE_PATTERN, _GROUPS[field])


# What a match is rewritten to: fields without blanks first, then those without quotes, and the request,
# which may hold anything, last.  A match starts with "ip", so the leading quote tells it from other lines.
_REORDERED = '"$1 $2 $3 $4 $5 $7 $8 $9"$10"$6'
_PLAIN = ["ip", "ident", "user", "time", "offset", "status", "size"]
_ORDER = [*_PLAIN, "referrer", "agent", "request"]


def line_fields(value: Column | str) -> Column:
    """All fields of a line in one array, for ``field_of``; null if the line does not match the grammar.

    This is the only pass of the full-line pattern that a line needs.  Keep the result in a column
    behind a generator (``explode``), or the optimizer repeats the match for every field.
    """
    v = _col(value)

    def fields(match: Column) -> Column:
        parts = F.split(match.substr(F.lit(2), F.length(match)), " ", len(_PLAIN) + 1)
        free = F.split(F.get(parts, F.lit(len(_PLAIN))), '"', len(_ORDER) - len(_PLAIN))
        return F.when(match.startswith('"'), F.concat(F.slice(parts, 1, len(_PLAIN)), free))

    match = F.when(v.startswith("ip"), F.regexp_replace(v, LOG_LINE_PATTERN, _REORDERED))
    return F.get(F.transform(F.array(match), fields), F.lit(0))


def field_of(fields: Column | str, field: str) -> Column:
    """One grammar field of a line's ``line_fields`` ('' when the line did not match)."""
    return F.coalesce(F.get(_col(fields), F.lit(_ORDER.index(field))), F.lit(""))


def well_formed(value: Column | str) -> Column:
    """True when the whole line matches the log grammar, False otherwise (never null).

    The client group can never be empty on a match, so a non-empty client
    doubles as the match test and saves a separate regular-expression pass.
    """
    v = _col(value)
    return F.coalesce(log_field(v, "ip") != F.lit(""), F.lit(False))


def response_bytes(size: Column | str) -> Column:
    """The size token as a 32-bit integer, 0 when it is not one.

    ``'007'`` is 7 and ``'-5'`` is -5; ``'-'``, ``'1.0'``, ``'7e2'`` and
    ``'2147483648'`` (outside 32 bits) are 0.  Never null, so unparseable sizes
    still count in a mean's denominator.
    """
    s = _col(size)
    parsed = F.when(s.rlike(_INTEGER_TOKEN), s.try_cast("int"))
    return F.coalesce(parsed, F.lit(0)).cast("int")


def browser_family(agent: Column | str) -> Column:
    """'ie' if the agent names MSIE, else 'firefox' if it names Firefox, else 'other'.

    Matching is case-sensitive and MSIE wins when both appear.
    """
    a = _col(agent)
    return (
        F.when(a.contains("MSIE"), F.lit("ie"))
        .when(a.contains("Firefox"), F.lit("firefox"))
        .otherwise(F.lit("other"))
    )


def event_time_from_log(time_token: Column | str, offset: Column | str) -> Column:
    """UTC instant of a log time ``dd/Mon/yyyy:HH:MM:SS`` with its ``+hhmm`` offset.

    Null when the token is not in that shape or is not a real calendar time.  Any sign with four
    digits is an offset, ``+1900`` too, so it is subtracted here and not left to the time parser.
    The result does not depend on the session time zone.
    """
    t, o = _col(time_token), _col(offset)
    local = F.try_to_timestamp(F.concat(t, F.lit(" +0000")), F.lit("dd/MMM/yyyy:HH:mm:ss Z"))
    minutes = F.substring(o, 2, 2).try_cast("long") * 60 + F.substring(o, 4, 2).try_cast("long")
    ahead = F.when(o.startswith("-"), -minutes).otherwise(minutes)
    return F.when(t.rlike(_LOG_TIME_SHAPE), F.timestamp_micros(F.unix_micros(local) - ahead * 60_000_000))
