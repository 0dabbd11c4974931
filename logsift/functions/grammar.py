r"""The access-log line grammar and the log time format.

A line is accepted when it matches, from its first character:

    client SP ident SP user SP [time] SP "method target[ protocol]" SP status SP size

``time`` is letters, digits, ``_``, ``:`` and ``/``, one whitespace character, a
sign and four digits.  The request holds a method token, one space, a target
token, then optional whitespace and an optional third token.  ``status`` is
exactly three digits and ``size`` one or more digits; whatever follows the size
is ignored, so Combined Log Format lines parse too.

The pattern below is written with possessive quantifiers so that matching
takes linear time: a long target in a line that fails late (a size of '-', a
four-digit status) must not make the engine retry every split of the target.
The request's target is captured by one of two alternatives, tried in order:
a target followed by white space and a protocol token closing the quotes
(group 4), or a target whose last character is the closing quote (group 5, a
request without protocol).  These are exactly the ways the plain form
``"(\S+) (\S+)\s*\S*"`` can match, in the same order of preference, so
both forms accept the same lines with the same captures.

Groups: 1 client, 2 time, 3 method, 4 or 5 target, 6 status, 7 size.
A line is matched once: the match is rewritten to its fields, which are then split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The part of the grammar before the size: client, ident, user, time, request, status.
_PREFIX = r'^(\S++) \S++ \S++ \[([\w:/]++\s[+\-]\d{4})\] "(\S++) (?:(\S++)\s++\S*"|(\S+)") (\d{3}) '

#: Access-log line grammar (Common Log Format prefix; trailing text ignored).
LINE_PATTERN = _PREFIX + r'(\d+)'

#: The same grammar with a size of ``-`` also accepted (group 7 is then ``-``).
MISSING_SIZE_LINE_PATTERN = _PREFIX + r'(\d+|-)'

#: The grammar followed by the two double-quoted fields of combined logs:
#: group 8 the referrer, group 9 the user agent (fields with no inner quote).
QUOTED_PAIR_PATTERN = LINE_PATTERN + r' "([^"]*+)" "([^"]*+)"'

#: The combined-log fields followed by a response time in seconds that closes
#: the line, trailing white space allowed: group 8.
RESPONSE_TIME_PATTERN = LINE_PATTERN + r' "[^"]*+" "[^"]*+" (\d+(?:\.\d+)?|\.\d+)\s*$'

#: Bracketed log time: day, English month abbreviation, year, time and offset.
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss xx"

#: Number of groups of the grammar; extension patterns number their groups after these.
GRAMMAR_GROUPS = 7
#: A matching line rewritten to its fields, divided by blanks: none but the time, which comes last, can hold one.
_FIELDS_TEXT = "$1 $3 $4$5 $6 $7 $2"
_FIELD_POSITIONS = {"ip": 0, "method": 1, "url": 2, "status": 3, "bytes": 4, "timestamp_str": 5}


def line_parts(value: Column, pattern: str = LINE_PATTERN) -> Column:
    """All fields of the grammar as an array, from a single match of the line.

    The second alternative takes lines that do not match, whose fields are empty.
    """
    return F.split(F.regexp_replace(value, rf"(?s)^(?:{pattern.removeprefix('^')}.*+|.*+)$", _FIELDS_TEXT), " ", 6)


def log_field(parts: Column, name: str) -> Column:
    """One field of ``line_parts`` as a typed column.

    Text fields are the captured text ('' when the line does not match, NULL
    when the line is NULL).  ``status`` is an INT and ``bytes`` a BIGINT; both are
    NULL when the line does not match, and ``bytes`` is NULL beyond 64 bits.
    """
    raw = F.get(parts, _FIELD_POSITIONS[name])
    return raw.try_cast({"status": "int", "bytes": "bigint"}.get(name, "string"))


def parse_log_time(text: Column) -> Column:
    """The UTC instant of a bracketed log time, offset applied; NULL for an impossible date or other shape."""
    return F.try_to_timestamp(text, F.lit(LOG_TIME_FORMAT))
