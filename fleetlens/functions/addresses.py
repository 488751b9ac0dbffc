"""MAC and IPv4 address expressions.

All parsing is done with built-in regular expressions and arithmetic so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Six groups of two hexadecimal digits separated by ':' or '-', nothing else.
# \z (not $) so that a trailing line break does not pass.
MAC_PATTERN = r"^[0-9A-Fa-f]{2}([:-][0-9A-Fa-f]{2}){5}\z"

# Four decimal parts joined by dots, nothing else (range checked separately).
IPV4_PATTERN = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"

CIDR_PATTERN = r"^([0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3})/([0-9]{1,2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mac_is_valid(mac: Column | str) -> Column:
    """True when the text is a well-formed 48-bit MAC address (either case)."""
    return F.coalesce(_col(mac).rlike(MAC_PATTERN), F.lit(False))


def mac_to_long(mac: Column | str) -> Column:
    """The MAC address read as a 48-bit number, NULL when malformed.

    ``conv`` alone would accept junk (it stops at the first bad digit), so
    the pattern guards it.
    """
    m = _col(mac)
    digits = F.regexp_replace(m, "[:-]", "")
    return F.when(mac_is_valid(m), F.conv(digits, 16, 10).try_cast("long"))


def ipv4_to_long(ip: Column | str) -> Column:
    """The IPv4 address as an unsigned 32-bit value in a long; NULL unless well-formed."""
    c = _col(ip)
    # try_cast: an unmatched address extracts '' and must give NULL, not an error, under ANSI mode.
    parts = [F.regexp_extract(c, IPV4_PATTERN, i).try_cast("long") for i in range(1, 5)]
    in_range = parts[0] <= 255
    for p in parts[1:]:
        in_range = in_range & (p <= 255)
    value = parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]
    return F.when(c.rlike(IPV4_PATTERN) & in_range, value)


def cidr_network(cidr: Column | str) -> Column:
    """Network address of an IPv4 CIDR text as a long, NULL when malformed."""
    return ipv4_to_long(F.regexp_extract(_col(cidr), CIDR_PATTERN, 1))


def cidr_prefix(cidr: Column | str) -> Column:
    """Prefix length of an IPv4 CIDR text, NULL when malformed or above 32."""
    c = _col(cidr)
    p = F.regexp_extract(c, CIDR_PATTERN, 2)
    return F.when(c.rlike(CIDR_PATTERN) & (p.try_cast("int") <= 32), p.try_cast("int"))


def cidr_bounds(cidr: Column | str) -> tuple[Column, Column]:
    """(first, last) address value of an IPv4 CIDR block, both NULL when the text is malformed."""
    net, prefix = cidr_network(cidr), cidr_prefix(cidr)
    size = F.pow(F.lit(2), F.lit(32) - prefix).cast("long")
    first = net - F.pmod(net, size)
    return first, first + size - F.lit(1)


def in_range(ip_value: Column, first: Column, last: Column) -> Column:
    """Whether an address value lies in [first, last]; NULL address or bounds give false."""
    return F.coalesce((ip_value >= first) & (ip_value <= last), F.lit(False))
