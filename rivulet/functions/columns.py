"""Scalar column expressions shared by the jobs. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


#: Seconds from 1970 to the first and past the last instant of the years 1 to 9999.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def epoch_instant(number: Column, per_second: int = 1) -> Column:
    """The instant of an epoch number in seconds, or in parts of ``per_second``; null outside the years 1 to 9999."""
    function = {1: F.timestamp_seconds, 1_000: F.timestamp_millis, 1_000_000: F.timestamp_micros}[per_second]
    known = number.between(FIRST_SECOND * per_second, LAST_SECOND * per_second)
    return function(F.when(known, number))


def decimal_product(quantity: Column, price: Column) -> Column:
    """quantity × price as an exact DECIMAL(18,2); null when either factor is null."""
    return (quantity.cast("decimal(10,0)") * price.cast(MONEY)).cast(MONEY)


def digits_to_int(text: Column) -> Column:
    """An INT from text made of one or more ASCII digits and nothing else, else null."""
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("int"))


def lower_or_empty(text: Column) -> Column:
    """Case-folded text with null read as the empty text."""
    return F.lower(F.coalesce(text, F.lit("")))


def epoch_millis(ts: Column) -> Column:
    """Epoch milliseconds of an instant, rounded down."""
    return F.unix_millis(ts)


def dotted_quad(number: Column) -> Column:
    """A whole number taken modulo 2^32 and written as four bytes, high to low."""
    n = F.pmod(number, F.lit(4294967296).cast("decimal(38,0)")).cast("long")
    parts = [F.shiftrightunsigned(n, shift).bitwiseAND(255).cast("string") for shift in (24, 16, 8, 0)]
    return F.concat_ws(".", *parts)


def utc_timestamp_from_parts(date_text: Column, time_text: Column) -> Column:
    """``dd/MM/yyyy`` and ``HH:mm:ss`` read as a UTC instant; null unless both are
    exactly in that form and name a real day and time of day."""
    date_ok = date_text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z")
    time_ok = time_text.rlike(r"^[0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    day = F.substring(date_text, 1, 2).cast("int")
    month = F.substring(date_text, 4, 2).cast("int")
    year = F.substring(date_text, 7, 4).cast("int")
    hour = F.substring(time_text, 1, 2).cast("int")
    minute = F.substring(time_text, 4, 2).cast("int")
    second = F.substring(time_text, 7, 2).cast("int")
    parts_ok = (hour <= 23) & (minute <= 59) & (second <= 59)
    made = F.try_make_timestamp(year, month, day, hour, minute, second.cast("decimal(8,6)"), F.lit("UTC"))
    return F.when(date_ok & time_ok & parts_ok, made)


def parse_delimited(text: Column, fields: list[tuple[str, str]], sep: str = ",") -> list[Column]:
    """Fields of a delimited line bound by position: ``fields`` is a list of
    (name, Spark SQL type); no quoting is honoured. A missing field or a value
    that does not fit its type reads as null."""
    import re

    parts = F.split(text, re.escape(sep), -1)
    out = []
    for i, (name, dtype) in enumerate(fields):
        value = F.get(parts, i)
        out.append((value if dtype == "string" else F.trim(value).try_cast(dtype)).alias(name))
    return out
