"""IPv4 address and CIDR network expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dotted IPv4: four decimal numbers of 1 to 3 digits, nothing else.
_DOTTED = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"
# a.b.c.d/n
_CIDR = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})/([0-9]{1,2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _octets_value(text: Column, pattern: str) -> Column:
    """32-bit value of the dotted quad in ``text``; NULL unless every octet
    is 0 to 255."""
    octs = [F.regexp_extract(text, pattern, i).try_cast("bigint") for i in range(1, 5)]
    in_range = octs[0] <= 255
    for o in octs[1:]:
        in_range = in_range & (o <= 255)
    value = octs[0] * 16777216 + octs[1] * 65536 + octs[2] * 256 + octs[3]
    return F.when(text.rlike(pattern) & in_range, value)


def ipv4_value(ip: Column | str) -> Column:
    """Numeric value (BIGINT) of a valid dotted IPv4 address, else NULL."""
    return _octets_value(_col(ip), _DOTTED)


def is_valid_ipv4(ip: Column | str) -> Column:
    """True for a valid dotted IPv4 address; False otherwise, also for NULL."""
    return F.coalesce(ipv4_value(ip).isNotNull(), F.lit(False))


def cidr_address(cidr: Column | str) -> Column:
    """Numeric value of the address part of a valid a.b.c.d/n, else NULL."""
    c = _col(cidr)
    plen = F.regexp_extract(c, _CIDR, 5).try_cast("int")
    return F.when(plen <= 32, _octets_value(c, _CIDR))


def cidr_prefix_length(cidr: Column | str) -> Column:
    """n of a valid a.b.c.d/n (0 to 32), else NULL."""
    c = _col(cidr)
    plen = F.regexp_extract(c, _CIDR, 5).try_cast("int")
    return F.when(cidr_address(c).isNotNull(), plen)


def network_prefix(address: Column | str, plen: Column | str) -> Column:
    """The first ``plen`` bits of a 32-bit address, as a number."""
    return F.call_function("shiftright", _col(address), F.lit(32) - _col(plen))


def host_bits_set(address: Column | str, plen: Column | str) -> Column:
    """True when bits after the first ``plen`` are not all zero."""
    a, n = _col(address), _col(plen)
    return F.call_function("shiftleft", network_prefix(a, n), F.lit(32) - n) != a
