"""Time expressions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_365_DAYS = 365 * 86_400 * 1_000_000


def as_of_literal(as_of: str | _dt.datetime | None) -> Column:
    """One evaluation instant per run as a TIMESTAMP literal.

    ``None`` means the moment this is called (the start of the run), fixed
    as a literal so every row and every task sees the same instant.
    Strings are read as UTC, e.g. '2026-07-01 00:00:00'.
    """
    if as_of is None:
        as_of = _dt.datetime.now(_dt.timezone.utc)
    if isinstance(as_of, str):
        as_of = _dt.datetime.fromisoformat(as_of)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=_dt.timezone.utc)
    micros = int(as_of.timestamp()) * 1_000_000 + as_of.microsecond
    return F.timestamp_micros(F.lit(micros))


def age_in_years(as_of: Column, created: Column | str) -> Column:
    """floor((as_of - created) / 365 days), exact to the microsecond, as INT.

    Floor, not truncation, so a date just after ``as_of`` gives -1.
    """
    c = F.col(created) if isinstance(created, str) else created
    diff = F.unix_micros(as_of) - F.unix_micros(c)
    d = F.lit(MICROS_PER_365_DAYS)
    return ((diff - F.pmod(diff, d)) / d).cast("int")


def utc_timestamp_14(text: Column | str) -> Column:
    """TIMESTAMP from 14 digits yyyyMMddHHmmss read as UTC, else NULL.

    The explicit '+0000' offset keeps the result independent of the
    session time zone.
    """
    t = F.col(text) if isinstance(text, str) else text
    return F.when(
        t.rlike(r"^[0-9]{14}\z"),
        F.try_to_timestamp(F.concat(t, F.lit("+0000")), F.lit("yyyyMMddHHmmssZ")),
    )
