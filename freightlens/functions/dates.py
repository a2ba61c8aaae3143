"""Date expressions: calendar day, month text and spreadsheet serial days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from freightlens.functions.keys import as_number, col_

# Day zero of spreadsheet serial dates (serial 45292 is 2024-01-01), and the serials of 0001-01-01 and 9999-12-31.
SERIAL_EPOCH = "1899-12-30"
FIRST_SERIAL, LAST_SERIAL = -693593, 2958465


def day_of(c: str | Column) -> Column:
    """Calendar date of a timestamp (with or without zone)."""
    return F.to_date(col_(c))


def month_text(day: str | Column) -> Column:
    """``yyyy-MM`` text of a date; null stays null."""
    return F.date_format(col_(day), "yyyy-MM")


def day_text(day: str | Column) -> Column:
    """``yyyy-MM-dd`` text of a date; null stays null."""
    return F.date_format(col_(day), "yyyy-MM-dd")


def serial_day(serial: str | Column) -> Column:
    """Date of a spreadsheet serial number of days (whole part) since 1899-12-30; null outside the years 1 to 9999."""
    s = col_(serial)
    whole = F.when(~F.isnan(s) & (s >= FIRST_SERIAL) & (s < LAST_SERIAL + 1), F.floor(s).cast("int"))
    return F.date_add(F.lit(SERIAL_EPOCH).cast("date"), whole)


def text_timestamp(c: str | Column) -> Column:
    """Timestamp from workbook text: ``yyyy-MM-dd[ HH:mm:ss]`` or a serial day number.

    Spreadsheets store dates as days since 1899-12-30 with the time of day as
    the fraction; text dates are read as written.
    """
    t = F.trim(col_(c))
    text = F.coalesce(F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss")),
                      F.try_to_timestamp(t, F.lit("yyyy-MM-dd"))).cast("timestamp_ntz")
    serial = as_number(t)
    day = serial_day(serial)
    seconds = F.round((serial - F.floor(serial)) * F.lit(86400.0)).cast("int")
    from_serial = F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day),
        (seconds / 3600).cast("int"), ((seconds % 3600) / 60).cast("int"), (seconds % 60).cast("decimal(8,6)"))
    return F.coalesce(text, F.when(serial.isNotNull() & ~F.isnan(serial), from_serial))


def period_filter(day: str | Column, month: str | None = None, on_day: str | None = None) -> Column:
    """Predicate for a dashboard period: a day wins over a month; neither means all."""
    d = col_(day)
    if on_day is not None:
        return d == F.lit(on_day).cast("date")
    if month is not None:
        start = F.lit(f"{month}-01").cast("date")
        return (d >= start) & (d < F.add_months(start, 1))
    return F.lit(True)
