"""Text column expressions: space trimming, blank handling and title case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters after which title case starts a new word.
WORD_BREAKS = " -/_"


def trim_spaces(c: Column) -> Column:
    """Strip leading and trailing U+0020 only; tabs and no-break spaces stay."""
    return F.trim(c)


def blank_to_null(c: Column) -> Column:
    """Trimmed text, NULL when nothing is left."""
    t = trim_spaces(c)
    return F.when(t != "", t)


def title_case(c: Column) -> Column:
    """Upper-case the first letter of each word, lower-case the rest.

    A word starts at the beginning of the text or after a space, '-', '/' or
    '_', so 'heat-pump' becomes 'Heat-Pump' (Spark's initcap splits on spaces
    only). Case mapping is Unicode's.
    """
    pieces = F.split(F.lower(c), "(?<=[ /_-])")
    return F.array_join(
        F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))),
        "",
    )


def is_blank(c: Column) -> Column:
    """True when the value is NULL or empty after trimming U+0020."""
    return c.isNull() | (trim_spaces(c) == "")


def row_digest(columns: list[str]) -> list[Column]:
    """Two 64-bit hashes that together tell rows apart by their text columns; NULL differs from every text.

    Hashing passes over NULL, so the places of NULLs are hashed first.
    """
    places = F.concat(*[F.when(F.col(c).isNull(), "0").otherwise("1") for c in columns])
    return [F.xxhash64(F.lit(start), places, *columns) for start in (1, 2)]
