"""Licence notices in documents, by Dice similarity of word bigrams with licence templates.

Passages are windows of words anywhere in the text, whatever its line breaks. The number of bigrams
bounds the similarity from above, so a template is compared only with windows of about its size.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from itertools import islice
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maillake.llm.shared import text_slices, with_workers

WORDS = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")

#: Short notices and standard texts by which works state their licence.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
        "except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0"],
    "BSD-3-Clause": ["Released under the BSD 3-Clause License."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        "and associated documentation files (the \"Software\"), to deal in the Software without "
        "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
        "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
        "Software is furnished to do so, subject to the following conditions:"],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}


def bigrams(text: str) -> Counter:
    """Counts of neighbouring words of the normalised text: lower case, words and numbers only."""
    words = WORDS.findall(text.lower())
    return Counter(zip(words, words[1:]))


def _windows(at: list[int], pairs: list[tuple[str, str]], wanted: Counter, size: int,
             least: float) -> Iterator[tuple[float, int, int]]:
    """(similarity, first bigram, last bigram) of the best window from each place in ``at``.

    ``at`` are the places of the text's bigrams that the template holds. The best window begins and
    ends with such a bigram, and needs at least ``low`` of them within the largest size.
    """
    low, high = size * least / (2 - least), size * (2 - least) / least
    fewest = max(1, ceil(low - 1e-9))
    for k in range(len(at) - fewest + 1):
        start = at[k]
        if at[k + fewest - 1] - start >= high:
            continue
        left, common, best = dict(wanted), 0, (0.0, 0, 0)
        for end in islice(at, k, None):
            total = end - start + 1
            if total > high:
                break
            if left[pairs[end]]:
                left[pairs[end]] -= 1
                common += 1
                best = max(best, (2 * common / (total + size), start, end))
        if best[0] >= least:
            yield best


def scan(text: str, templates: list[tuple[str, Counter, int]], least: float) -> list[tuple[str, int, float]]:
    """(licence, first line from 0, similarity) of the best passage for each licence found.

    Of passages that overlap, only the most similar counts.
    """
    text = text.lower()
    words = WORDS.findall(text)
    pairs = list(zip(words, words[1:]))
    known = set().union(*(wanted for _, wanted, _ in templates))
    shared = [i for i, pair in enumerate(pairs) if pair in known]
    found = sorted((-dice, start, name, end) for name, wanted, size in templates
                   for dice, start, end in _windows([i for i in shared if pairs[i] in wanted],
                                                    pairs, wanted, size, least))
    taken: list[tuple[int, int]] = []
    best: dict[str, tuple[int, float]] = {}
    for dice, start, name, end in found:
        after = bisect_left(taken, (start, end))
        # Two passages overlap if they share a word; the last bigram ends one word further.
        if ((after and taken[after - 1][1] + 1 >= start)
                or (after < len(taken) and taken[after][0] <= end + 1)):
            continue
        taken.insert(after, (start, end))
        best.setdefault(name, (start, -dice))
    if not best:
        return []
    places = [word.start() for word in WORDS.finditer(text)]
    return [(name, text.count("\n", 0, places[start]), dice) for name, (start, dice) in best.items()]


def license_report(docs: DataFrame, templates: Mapping[str, list[str]] = TEMPLATES,
                   least: float = 0.8) -> DataFrame:
    """A row per document and licence whose notice it holds, with the line and the similarity.

    Where notices of several licences resemble one passage, the most similar is reported. Documents
    without a notice, null and empty ones give no row; repeated rows are reported each.
    """
    known = [(name, bigrams(text), sum(bigrams(text).values()))
             for name, texts in sorted(templates.items()) for text in texts]

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            rows, found = [], []
            for row, text in enumerate(texts):
                hits = scan(text, known, least)
                rows += [row] * len(hits)
                found += hits
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())),
                 pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.int64()),
                 pa.array([f[2] for f in found], pa.float64())],
                names=["doc_id", "license", "line", "similarity"])

    rows = with_workers(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    return rows.mapInArrow(find, "doc_id long, license string, line long, similarity double")
