"""Parsing of raw text columns: timestamps and conversion labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trialscope.config import TIMESTAMP_FORMAT

# Outer white space stripped from labels: space, tab, line feed, carriage
# return, form feed and vertical tab.
_OUTER_SPACE = " \t\n\r\f\u000b"


def parse_utc_timestamp(col: Column | str) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` text; any other text, or an impossible
    date or time, becomes null instead of failing the job."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_timestamp(c, F.lit(TIMESTAMP_FORMAT))


def strip_outer_space(col: Column | str) -> Column:
    """Remove leading and trailing white space, tabs included
    (``trim`` alone keeps tabs); a plain character trim, no regex."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(_OUTER_SPACE))


def label_from_text(col: Column | str, strip: bool = True) -> Column:
    """Map a conversion label to 1/0; anything else becomes null.

    ``strip=True`` removes outer white space before lower-casing (the
    analysis jobs); ``strip=False`` only lower-cases (the staging model),
    so padded labels are invalid there.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = F.lower(strip_outer_space(c) if strip else c)
    return (
        F.when(text == F.lit("true"), F.lit(1))
        .when(text == F.lit("false"), F.lit(0))
        .otherwise(F.lit(None).cast("int"))
    )


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour periods from ``start`` to ``end`` (floor), as int."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    micros = F.unix_micros(e) - F.unix_micros(s)
    return F.floor(micros / F.lit(86_400_000_000)).cast("int")


def whole_days_toward_zero(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded toward zero."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    micros = F.unix_micros(e) - F.unix_micros(s)
    return (micros / F.lit(86_400_000_000)).cast("long").cast("int")


def fractional_days_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed days as a double: seconds between the two times / 86400."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    seconds = (F.unix_micros(e) - F.unix_micros(s)).cast("double") / F.lit(1e6)
    return seconds / F.lit(86400.0)
