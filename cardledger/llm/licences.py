"""Licence notices in texts, by the Dice coefficient of word bigrams; DataFrame functions only.

A text is normalised (lower case, runs of other characters than letters and digits, line
breaks too, as one blank). Its runs of words are compared with the notices and licence
texts in ``TEMPLATES``, so a notice is found within a longer line and across lines. The
run most similar to a template begins with one of its bigrams, and one of the first third:
a similarity of 0.8 leaves no more out. Runs start there and have lengths around the
template's. A text with such a run also holds one of a few telling word parts; other
texts are dropped first.

Licences that differ in a few words only (``TELLING_APART``) are told apart by these words.
Of overlapping runs the one that shares most with its template counts. Null texts and texts
without a notice have no row. Repeated rows count again. An empty table gives an empty result.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WARRANTY_BSD = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT
SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING
IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_CONDITIONS_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the distribution. """
_PERMISSION_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,
publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject
to the following conditions: """

#: Usual wording of licence notices, whole short licences and the openings of long ones, by SPDX identifier.
TEMPLATES = [
    ("MIT", _PERMISSION_MIT),
    ("MIT", _PERMISSION_MIT + """The above copyright notice and this permission notice shall be included in all copies or substantial portions
     of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
     WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE
     LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
     CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("BSD-2-Clause", _CONDITIONS_BSD + _WARRANTY_BSD),
    ("BSD-3-Clause", _CONDITIONS_BSD + """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
     promote products derived from this software without specific prior written permission. """ + _WARRANTY_BSD),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided
     that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS
     ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR
     BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
     PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
     PERFORMANCE OF THIS SOFTWARE."""),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND "
                   "DISTRIBUTION"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                "published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
            "files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    *[(f"CC-BY-{code}-4.0", f"This work is licensed under a Creative Commons Attribution-{terms} 4.0 International License.")
      for code, terms in (("SA", "ShareAlike"), ("NC", "NonCommercial"), ("ND", "NoDerivatives"), ("NC-SA", "NonCommercial-ShareAlike"),
                          ("NC-ND", "NonCommercial-NoDerivatives"))],
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License "
                 "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
                 "as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
]
#: Words that tell two licences of nearly the same wording apart: a notice must have those of its template and no others.
TELLING_APART = ("affero", "lesser", "noncommercial", "noderivatives", "sharealike", "nc", "nd", "sa")


def _bigrams(text: str) -> list[str]:
    """Distinct bigrams in the order of the text."""
    words = re.findall(r"[^\W_]+", text.lower())
    return list(dict.fromkeys(" ".join(pair) for pair in zip(words, words[1:])))


def _text_bigrams(text: Column) -> Column:
    words = F.filter(F.split(text, r"[^\p{L}\p{N}]+"), lambda w: w != "")
    size = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, size), F.slice(words, 2, size), lambda a, b: F.concat_ws(" ", a, b))


def _telling_pattern(templates: list[list[str]], spread: float) -> str:
    """Few word beginnings and word pairs, of which a line similar to any template has one at least.

    A similar line lacks at most a certain share of a template's bigrams, so those that
    the chosen ones occur in must be more.
    """
    may_lack = 1 - (1 + 1 / spread) / (1 + spread)
    found: dict[str, set[tuple[int, str]]] = {}
    for i, own in enumerate(templates):
        for bigram in own:
            for pattern in [w[:6] for w in bigram.split() if len(w) >= 6] or [bigram.replace(" ", r"[^\p{L}\p{N}]+")]:
                found.setdefault(pattern, set()).add((i, bigram))
    chosen: list[str] = []
    covered: set[tuple[int, str]] = set()
    while open_ := {i for i, own in enumerate(templates) if sum(c[0] == i for c in covered) <= may_lack * len(own)}:
        chosen.append(max(sorted(found), key=lambda p: sum(c[0] in open_ for c in found[p] - covered)))
        covered |= found[chosen[-1]]
    return "|".join(chosen)


def _without_overlaps(runs: Column) -> Column:
    """Of ``runs`` in order of their start, the best of each that overlap."""
    def add(kept: Column, run: Column) -> Column:
        last = F.element_at(kept, -1)
        better = F.struct(run["shared"], run["similarity"]) > F.struct(last["shared"], last["similarity"])
        return (F.when((F.size(kept) == 0), F.array(run)).when(run["start"] > last["end"], F.concat(kept, F.array(run)))
                .when(better, F.concat(F.slice(kept, 1, F.size(kept) - 1), F.array(run))).otherwise(kept))

    return F.aggregate(runs, F.slice(runs, 1, 0), add)


def licence_notices(docs: DataFrame, least: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, licence, n_lines, similarity``: how many notices of a licence a text has, and the best one's similarity."""
    templates = [(name, _bigrams(text)) for name, text in TEMPLATES]
    spread = (2 - least) / least
    telling = _telling_pattern([own for _, own in templates], spread)
    may_lack = 1 - (1 + 1 / spread) / (1 + spread)
    openings = [own[:int(may_lack * len(own)) + 1] for _, own in templates]
    longest = int(spread * max(len(own) for _, own in templates))
    texts = (docs.select(F.col(id_col).alias("id"), F.lower(text_col).alias("text")).filter(F.col("text").rlike(telling))
             .select("id", F.monotonically_increasing_id().alias("row"), F.explode(F.array(_text_bigrams(F.col("text")))).alias("bigrams")))
    opens = F.filter(F.transform("bigrams", lambda b, i: F.when(b.isin(sorted({b for o in openings for b in o})), i)), lambda i: i.isNotNull())
    runs = (texts.select("id", "row", "bigrams", F.explode(opens).alias("start"))
            .select("id", "row", "start", F.explode(F.array(F.slice("bigrams", F.col("start") + 1, longest))).alias("run")))

    def alike(name: str, own: list[str], opening: list[str]) -> Column:
        step = max(1, len(own) // 16)
        terms = F.lit(" ".join(w for w in TELLING_APART if any(w in b.split() for b in own)))
        sizes = [n for n in range(len(own) % step, int(len(own) * spread) + 1, step) if n >= len(own) / spread]

        def compare(n: Column) -> Column:
            part = F.slice("run", 1, n)
            shared = F.size(F.array_intersect(part, F.array(*map(F.lit, own))))
            similarity = 2.0 * shared / (F.size(F.array_distinct(part)) + len(own))
            words = F.split(F.concat_ws(" ", part), " ")
            same_terms = F.concat_ws(" ", F.array_intersect(F.array(*map(F.lit, TELLING_APART)), words)) == terms
            return F.when((similarity >= least) & same_terms, F.struct(shared.alias("shared"), similarity.alias("similarity"),
                                                        (F.col("start") + F.size(part)).alias("end"), F.lit(name).alias("licence")))

        return F.when(F.element_at("run", 1).isin(opening), F.array_max(F.transform(F.array(*map(F.lit, sizes)), compare)))

    best = F.array_max(F.array(*(alike(*t, o) for t, o in zip(templates, openings))))
    found = (runs.select("id", "row", "start", F.explode(F.array(best)).alias("best")).filter(F.col("best").isNotNull())
             .groupBy("row").agg(F.first("id").alias("id"), F.sort_array(F.collect_list(F.struct("start", "best.*"))).alias("runs")))
    return (found.select("id", F.explode(_without_overlaps(F.col("runs"))).alias("best"))
            .groupBy("id", F.col("best.licence").alias("licence"))
            .agg(F.count("*").alias("n_lines"), F.max("best.similarity").alias("similarity")))
