"""Client addresses as numbers of fixed width, so that networks are their prefixes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE = r"(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
IPV4_PATTERN = rf"^{_BYTE}(?:\.{_BYTE}){{3}}\z"
#: Groups of an IPv6 address on one side of '::'.
GROUPS_PATTERN = r"^(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4})*)?\z"


def _hex(number: Column, digits: int) -> Column:
    return F.lpad(F.lower(F.hex(number.cast("bigint"))), digits, "0")


def ipv4_digits(ip: Column) -> Column:
    """The eight hex digits of a valid dotted address, else null."""
    octets = F.split(ip, r"\.")
    return F.when(ip.rlike(IPV4_PATTERN), F.concat(*(_hex(F.get(octets, F.lit(i)), 2) for i in range(4))))


def ipv6_digits(ip: Column) -> Column:
    """The 32 hex digits of a valid IPv6 address in any standard spelling, else null; zones are not accepted."""
    dotted = F.regexp_extract(ip, rf"{_BYTE}(?:\.{_BYTE}){{3}}\z", 0)
    tail = ipv4_digits(dotted)
    plain = F.when(dotted == "", ip).otherwise(F.concat(
        F.substring(ip, F.lit(1), F.length(ip) - F.length(dotted)), F.substring(tail, 1, 4), F.lit(":"), F.substring(tail, 5, 4)))
    halves = F.split(plain, "::")
    sides = F.transform(halves, lambda half: F.filter(F.split(half, ":"), lambda group: group != ""))
    groups = F.flatten(sides)
    missing = F.greatest(8 - F.size(groups), F.lit(0))
    filled = F.concat(F.get(sides, F.lit(0)), F.array_repeat(F.lit("0"), missing), F.coalesce(F.get(sides, F.lit(1)), F.array().cast("array<string>")))
    # '::' may stand once, for at least one group.
    whole = F.when(F.size(halves) == 1, missing == 0).otherwise((F.size(halves) == 2) & (missing > 0)) & (F.size(groups) <= 8)
    valid = whole & F.forall(halves, lambda half: half.rlike(GROUPS_PATTERN))
    return F.when(valid, F.lower(F.array_join(F.transform(filled, lambda group: F.lpad(group, 4, "0")), "")))


def network_name(version: Column, digits: Column, bits: Column) -> Column:
    """A network as its first address, a slash and its prefix length, from the hex digits of its prefix."""
    octets = F.concat_ws(".", *(F.conv(F.substring(F.rpad(digits, 8, "0"), 2 * i + 1, 2), 16, 10) for i in range(4)))
    groups = F.concat_ws(":", *(F.substring(F.rpad(digits, 32, "0"), 4 * i + 1, 4) for i in range(8)))
    return F.concat_ws("/", F.when(version == 4, octets).otherwise(groups), bits.cast("string"))
