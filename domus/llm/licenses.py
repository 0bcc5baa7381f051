"""Licence notices in texts, told by their likeness to templates.

A passage and a template are reduced to their lower-case words and compared by
the Dice coefficient of their word bigrams, twice the shared ones over the sum
of both. Passages may begin and end anywhere, also within a line.
"""

from __future__ import annotations

import pkgutil
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Licences of the GNU project: name and version in notices, and the word for the work.
_GNU = {
    "GPL-2.0": ("GNU General Public License", "2", "program"),
    "GPL-3.0": ("GNU General Public License", "3", "program"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1", "library"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3", "library"),
    "AGPL-3.0": ("GNU Affero General Public License", "3", "program"),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_APACHE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'
    " You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0")
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
    ' (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify,'
    " merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is"
    " furnished to do so, subject to the following conditions:")
_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
_BSD_CLAUSES = (
    " 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
    " 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer"
    " in the documentation and/or other materials provided with the distribution.")
_BSD_NAMES = (
    " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived"
    " from this software without specific prior written permission.")
_BSD_DISCLAIMER = (
    ' THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT'
    " NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE"
    " COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES"
    " (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)"
    " HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)"
    " ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")


def _full_text(name: str) -> str:
    return pkgutil.get_data(__package__, f"license_texts/{name}.txt").decode()


def _gnu_text(license: str) -> str:
    """The full text; the AGPL's terms are those of the GPL but for the name and one section."""
    return re.sub(r"(?i)\bGNU General\b", "GNU Affero General", _full_text("GPL-3.0")) if license == "AGPL-3.0" else _full_text(license)


def _gnu_notices(name: str, version: str, work: str) -> tuple[str, ...]:
    """Every licence in the same wordings, so that only its name and version decide which one a notice is most like."""
    grant = (f"This {work} is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the"
             f" Free Software Foundation, either version {version} of the License, or (at your option) any later version.")
    warranty = (f" This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty"
                f" of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."
                f" You should have received a copy of the {name} along with this {work}.")
    return f"This work is licensed under the {name}, version {version}.", grant, grant + warranty


#: Wordings of common licences and their notices, as their publishers give them.
TEMPLATES: Mapping[str, Sequence[str]] = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        _APACHE,
        _APACHE + ' Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"'
        " BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing"
        " permissions and limitations under the License.",
        _full_text("Apache-2.0"),
    ),
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        _MIT,
        _MIT + " The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."
        ' THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF'
        " MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE"
        " FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION"
        " WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ),
    **{license: (*_gnu_notices(*notice), _gnu_text(license)) for license, notice in _GNU.items()},
    # The first sentence alone does not tell how many clauses follow.
    "BSD": (_BSD,),
    "BSD-2-Clause": (_BSD + _BSD_CLAUSES, _BSD + _BSD_CLAUSES + _BSD_DISCLAIMER),
    "BSD-3-Clause": (_BSD + _BSD_CLAUSES + _BSD_NAMES, _BSD + _BSD_CLAUSES + _BSD_NAMES + _BSD_DISCLAIMER),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this"
        " file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        _full_text("MPL-2.0"),
    ),
    "CC0-1.0": (_full_text("CC0-1.0"),),
    **{f"CC-{short}-{version}": (f"Licensed under CC {short} {version}.", f"This work is licensed under a Creative Commons {long} {version} {scope} License.")
       for short, long in _CREATIVE_COMMONS.items() for version, scope in (("3.0", "Unported"), ("4.0", "International"))},
    "All-Rights-Reserved": ("All rights reserved.",),
}

_WORD = re.compile(r"[^\W_]+")
Match = tuple[str, float, int, int]


class Passage(NamedTuple):
    """First and last word of a passage, the template it is like, and how many bigrams both share."""

    first: int
    last: int
    template: int
    likeness: float
    shared: int


def bigrams(words: Sequence[str]) -> Counter:
    """Counts of neighbouring words; a single word stands for itself."""
    return Counter(zip(words, words[1:])) if len(words) > 1 else Counter(words)


class Templates:
    """The templates with what it takes to find them anywhere in a text.

    A passage that is like enough to a template lacks a bounded share of its
    bigrams. So of the longest ones, which ordinary texts seldom have, a certain
    number must be there; only around those is the text compared.
    """

    def __init__(self, texts: Mapping[str, Sequence[str]], least: float):
        self.least = least
        rows = [(name, counts) for name in sorted(texts) for text in texts[name] if (counts := bigrams(_WORD.findall(text.lower())))]
        self.names, self.counts = [name for name, _ in rows], [counts for _, counts in rows]
        self.sizes = [counts.total() for counts in self.counts]
        self.needed: list[int] = []
        self.anchors: dict[tuple[str, str] | str, list[int]] = {}
        for index, (counts, size) in enumerate(zip(self.counts, self.sizes)):
            lacking, held = int(size - size * least / (2 - least) + 1e-9), 0
            for pair in sorted(counts, key=lambda pair: (-len("".join(pair)), pair)):
                if held > lacking + size // 6:
                    break
                held += counts[pair]
                self.anchors.setdefault(pair, []).append(index)
            self.needed.append(max(1, held - lacking))
        self.single_words = any(isinstance(pair, str) for pair in self.anchors)

    def scan(self, text: str | None) -> list[Match]:
        """Licence, likeness, first and last line of every notice, wherever in its lines it stands."""
        words = _WORD.findall((text or "").lower())
        pairs = list(zip(words, words[1:]))
        hits: dict[int, list[int]] = {}
        for at in [at for at, pair in enumerate(pairs) if pair in self.anchors]:
            for index in self.anchors[pairs[at]]:
                hits.setdefault(index, []).append(at)
        found = [passage for index, places in hits.items() for passage in self._passages(pairs, index, places)]
        if self.single_words:
            found += [Passage(at, at, index, 1.0, 1) for at, word in enumerate(words) for index in self.anchors.get(word, ())]
        if not found:
            return []
        ends = list(accumulate(len(_WORD.findall(line)) for line in text.lower().split("\n")))
        return [(self.names[one.template], one.likeness, bisect_right(ends, one.first), bisect_right(ends, one.last)) for one in self._apart(found)]

    def _passages(self, pairs: Sequence[tuple[str, str]], index: int, places: list[int]) -> Iterator[Passage]:
        """Passages like one template, around the places of its anchors: the best windows of its size, then fitted at both ends."""
        counts, size = self.counts[index], self.sizes[index]
        longest = int(size * (2 - self.least) / self.least + 1e-9)
        # A longer or shorter passage that is like enough shares so much with a window of the template's size.
        enough = max(1, size * (3 * self.least - 2) / self.least - 1e-9)
        groups: list[list[int]] = []
        for at in places:
            if groups and at - groups[-1][-1] <= longest:
                groups[-1].append(at)
            else:
                groups.append([at])
        for group in groups:
            if len(group) < self.needed[index]:
                continue
            begin, end = max(0, group[0] - longest), min(len(pairs), group[-1] + longest + 1)
            have, shared, most, best = Counter(), 0, 0, begin
            for at in range(begin, end + size):
                if at < end and (pair := pairs[at]) in counts:
                    have[pair] += 1
                    shared += have[pair] <= counts[pair]
                if at - size >= begin and (pair := pairs[at - size] if at - size < end else None) in counts:
                    shared -= have[pair] <= counts[pair]
                    have[pair] -= 1
                if most and at - best >= size:
                    if most >= enough:
                        _, length = self._fit(reversed(pairs[max(0, best + 1 - longest) : best + 1]), index)
                        first = best + 1 - length
                        likeness, length = self._fit(pairs[first : first + longest], index)
                        if likeness >= self.least:
                            yield Passage(first, first + length, index, likeness, round(likeness * (length + size) / 2))
                    most = 0
                if shared > most and at < end:
                    most, best = shared, at

    def _fit(self, pairs: Iterable[tuple[str, str]], index: int) -> tuple[float, int]:
        """The highest coefficient that a beginning of `pairs` has with a template, and the length of that beginning."""
        counts, size = self.counts[index], self.sizes[index]
        have, shared, best = Counter(), 0, (0.0, 0)
        for length, pair in enumerate(pairs, 1):
            if pair in counts:
                have[pair] += 1
                shared += have[pair] <= counts[pair]
                best = max(best, (2 * shared / (length + size), length))
        return best

    def _apart(self, found: list[Passage]) -> Iterator[Passage]:
        """Of passages that overlap, the one that shares most with its template; among near-equal ones the most alike."""
        clusters: list[list[Passage]] = []
        reach = -1
        for one in sorted(found):
            if one.first > reach:
                clusters.append([])
            clusters[-1].append(one)
            reach = max(reach, one.last)
        for cluster in clusters:
            kept = []
            while cluster:
                most = max(cluster, key=lambda one: one.shared)
                rivals = [one for one in cluster if one.shared >= self.least * most.shared and one.first <= most.last and most.first <= one.last]
                chosen = min(rivals, key=lambda one: (-one.likeness, -one.shared, self.names[one.template]))
                kept.append(chosen)
                cluster = [one for one in cluster if one.first > chosen.last or one.last < chosen.first]
            yield from sorted(kept)


def find_licenses(texts: DataFrame, key: str = "doc_id", column: str = "text", templates: Mapping[str, Sequence[str]] = TEMPLATES,
                  least: float = 0.8) -> DataFrame:
    """One row for each licence notice: `key`, `license`, `likeness`, `first_line`, `last_line` (from 0).

    Texts without a notice, null and empty ones have no row; repeated rows are scanned each.
    """
    kind = texts.schema[key].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = Templates(templates, least)
        for batch in batches:
            rows = [(k, *match) for k, text in zip(batch["key"], batch["text"]) for match in known.scan(text)]
            if rows:
                yield pd.DataFrame(rows, columns=["key", "license", "likeness", "first_line", "last_line"])

    return (
        texts.select(F.col(key).alias("key"), F.col(column).alias("text"))
        .mapInPandas(run, f"key {kind}, license string, likeness double, first_line int, last_line int")
        .withColumnRenamed("key", key)
    )
