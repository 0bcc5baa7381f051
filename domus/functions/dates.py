"""Date parsing for listing dates written in several layouts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from domus.functions.text import trim_spaces

# Accepted layouts, tried in this order: (whole-text pattern, Spark datetime format).
# Slashes and dots are day first; dashes with a trailing year are month first.
DATE_LAYOUTS = [
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "d/M/yyyy"),
    (r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$", "d.M.yyyy"),
    (r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$", "M-d-yyyy"),
]


def parse_date(c: Column, layouts=DATE_LAYOUTS) -> Column:
    """First layout that matches the trimmed text entirely and gives a real date, else NULL."""
    t = trim_spaces(c)
    return F.coalesce(*[F.when(t.rlike(pattern), F.try_to_date(t, fmt)) for pattern, fmt in layouts])


def parse_stamp(c: Column) -> Column:
    """A 'yyyy-MM-dd HH:mm:ss' load stamp as timestamp_ntz, NULL when not valid."""
    return F.when(
        c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz"),
    )
