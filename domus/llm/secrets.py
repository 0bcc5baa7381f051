"""Secrets in texts: assigned passwords and tokens, access keys and long hex strings, and credentials told by their company.

Some parts of a credential look like any other text: a random-looking word, a
user name, an address. Such weak parts are reported only where complementary
ones stand together: a random-looking word within reach of an access key or a
named identifier, and then also the endpoints within the same reach.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "identifier", "key", "endpoint")
#: Characters before and after an identifier within which the other parts belong to it.
REACH = 300
MIN_ASSIGNED = 6

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_IDENTIFIER = re.compile(r"""\b(?:user(?:name)?|login|client_?id|account(?:_?id)?|access_?key_?id)["']?\x20*[:=]\x20*["']?([\w.@+-]{3,})""", re.IGNORECASE | re.ASCII)
_KEY = re.compile(r"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{20,}={0,2}(?![A-Za-z0-9+/=_-])")
_ENDPOINT = re.compile(r"\b[a-z][a-z0-9+.-]{1,20}://[^\s\"'<>]+", re.ASCII)

Span = tuple[int, int, str]


def base_spans(text: str) -> list[Span]:
    """Spans that are secrets by their own form."""
    found = [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[1]) >= MIN_ASSIGNED]
    found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text)]
    return found + [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]


def linked_spans(text: str, base: list[Span]) -> list[Span]:
    """Weak parts that complete each other within an identifier's reach and do not overlap a base span."""
    names = [(m.start(), m.end(), "identifier") for m in _IDENTIFIER.finditer(text)]
    anchors = sorted(names + [span for span in base if span[2] == "access"])
    if not anchors:
        return []
    taken = sorted(base)
    ends = list(accumulate((end for _, end, _ in taken), max))

    def free(span: Span) -> bool:
        before = bisect_left(taken, (span[1],))
        return before == 0 or ends[before - 1] <= span[0]

    def near(spans: list[Span], others: list[Span]) -> list[Span]:
        """Those of `spans` that begin within reach of one of `others`; both are sorted by start."""
        starts = [start for start, _, _ in others]
        return [s for s in spans if bisect_right(starts, s[1] + REACH) > bisect_left(starts, s[0] - REACH)]

    keys = near([s for m in _KEY.finditer(text) if free(s := (m.start(), m.end(), "key"))], anchors)
    strong = sorted(keys + [span for span in base if span[2] == "assign"])
    if not strong:
        return []
    linked = near([n for n in names if free(n)], strong)
    anchors = sorted(linked + [a for a in anchors if a[2] == "access"])
    endpoints = [s for m in _ENDPOINT.finditer(text) if free(s := (m.start(), m.end(), "endpoint"))]
    return keys + linked + near(endpoints, anchors)


def find_spans(text: str | None) -> list[Span]:
    """All spans by start, then by the order of `KINDS`."""
    if not text:
        return []
    base = base_spans(text)
    return sorted(base + linked_spans(text, base), key=lambda span: (span[0], KINDS.index(span[2]), span[1]))


def find_secrets(texts: DataFrame, column: str = "text", into: str = "secrets") -> DataFrame:
    """Add the secrets of `column` as an array of structs `kind`, `start`, `end` (code points, end exclusive).

    Null or empty texts have an empty array. A column `into` is replaced.
    """

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([[{"kind": k, "start": s, "end": e} for s, e, k in find_spans(text)] for text in batch], dtype=object)

    return texts.withColumn(into, scan(column))
