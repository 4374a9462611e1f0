"""Rearranged texts, ranked search and benchmark leaks against plain Python, on made-up documents."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import pytest

from maillake.llm import decontamination, fill_middle, ranked_search, search_index, toxicity

WORDS = [f"w{i}" for i in range(300)]
STORY = " ".join(WORDS)
#: Made-up documents: nulls, repeated rows and ids, markers, odd blanks, capitals and a long text.
DOCS = [
    (1, "The quick brown fox jumps over the lazy dog and then it rests."), (2, None), (3, ""), (4, " \t\n"),
    (5, "one"), (5, "one"), (5, "two words "), (None, "no id: the quick brown fox"), (None, None),
    (6, "a marker <P> stays here and so does the rest of it"), (7, f"{STORY} {STORY}"),
    (8, "ÉCOLE école Ünder É the the the the"), (9, f"x {' '.join(WORDS[40:60])} y {' '.join(WORDS[45:57])}"),
    (10, " ".join(WORDS[:9] + ["gap"] + WORDS[9:30])), (11, "\x1cpi\xa0r² tail  "), (12, "İ W5-w6_w7 WORD"),
    *[(100 + i, f"word{i % 7} {' '.join(WORDS[i:i + 25])}\nEnd {i}.") for i in range(60)],
]
ITEMS = [
    (1, " ".join(WORDS[40:60])), (2, "The the"), (3, None), (4, "!?"), (5, " ".join(WORDS[3:14])),
    (None, "école"), (2, "quick brown"), (10, "W5 w6 w7"), (11, "word3 " + " ".join(WORDS[20:31])),
]
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*d, "extra", 1) for d in DOCS],
                                 "doc_id long, text string, row string, words int").repartition(3)


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame(ITEMS, "item_id long, text string")


def rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def rearranged(doc_id: int | None, text: str) -> tuple:
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, chance, order = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or chance % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if order % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_texts_and_their_restoration(docs, monkeypatch):
    want = [(doc_id, *rearranged(doc_id, text or ""), text or "") for doc_id, text in DOCS]
    assert {w[2] for w in want} == {"plain", "spm", "psm"}
    sha = [(*w[:5], *(hashlib.sha256(t.encode()).hexdigest() for t in w[5:])) for w in want]
    assert rows(fill_middle.fill_middle_report(docs)) == Counter(sha)
    texts = fill_middle.fill_middle_texts(fill_middle.fill_middle_pieces(docs)).drop("row")
    assert rows(texts) == Counter(w[:6] for w in want)
    assert fill_middle.fill_middle_report(docs.limit(0)).count() == 0


def test_long_texts_are_cut_into_pieces():
    data = ("word " * 20_000 + "end").encode()
    cut = fill_middle.cut_text(data, (5000, 15_000, 0, 0), 50, 80)
    written = list(fill_middle._written(data, cut))
    assert (cut.n, cut.form) == (20_001, "spm") and len(written) == 7
    assert max(p.count(b" ") for p in written) == fill_middle.PIECE_UNITS
    assert b"".join(written) == b"<S>" + data[74_999:] + b"<P>" + data[:24_999] + b"<M>" + data[24_999:74_999]


def ranking(k: int) -> Counter:
    counts = [(doc_id, Counter(words(text))) for doc_id, text in DOCS]
    counts = [(doc_id, found) for doc_id, found in counts if found]
    total = sum(found.total() for _, found in counts)
    best: Counter = Counter()
    for item_id, text in ITEMS:
        scores = []
        for doc_id, found in counts:
            norm = 25 + 75 * found.total() * len(counts) // total
            score = 0
            for term in words(text):
                having = sum(term in other for _, other in counts)
                if found[term]:
                    weight = math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * having + 1)))
                    score += weight * (1_000_000_000 * found[term] // (1000 * found[term] + 8 * norm))
            scores.append((-score, doc_id is None, doc_id))
        for rank, (score, _, doc_id) in enumerate(sorted(s for s in scores if s[0])[:k], 1):
            best[item_id, rank, doc_id, -score] += 1
    return best


@pytest.mark.parametrize("k, shard_terms", [(10, 1 << 22), (3, 50)])
def test_ranked_search(docs, items, k, shard_terms):
    assert rows(ranked_search.search_documents(docs, items, k, shard_terms)) == ranking(k)


def test_ranked_search_in_empty_tables(docs, items):
    assert ranked_search.search_documents(docs.limit(0), items).count() == 0
    assert ranked_search.search_documents(docs, items.limit(0)).count() == 0


def test_packed_numbers_round_trip():
    import numpy as np

    values = np.array([0, 1, 127, 128, 16_383, 16_384, 5, 1 << 40, 0])
    packed, ends = search_index.pack_numbers(values)
    assert ends.tolist() == [1, 2, 3, 5, 7, 10, 11, 17, 18]
    assert search_index.unpack_numbers(packed.tobytes()).tolist() == values.tolist()


def leaks() -> Counter:
    windows = {(tuple(found[i:i + 10]), "" if item is None else str(item)) for item, text in ITEMS
               if (found := words(text)) for i in range(max(1, len(found) - 9))}
    want: Counter = Counter()
    for doc_id, text in DOCS:
        found, hit, of = words(text), set(), set()
        for window, item in windows:
            for i in range(len(found) - len(window) + 1):
                if tuple(found[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    of.add(item)
        digest = hashlib.sha256(",".join(sorted(of)).encode()).hexdigest()
        want[doc_id, len(found), len(hit), len(of), digest, bool(hit)] += 1
    return want


@pytest.mark.parametrize("at_once", [100_000, 10])
def test_benchmark_leaks(docs, items, monkeypatch, at_once):
    monkeypatch.setattr(decontamination, "WINDOWS_AT_ONCE", at_once)
    assert rows(decontamination.contamination_report(docs, items)) == leaks()


def test_benchmark_leaks_in_empty_tables(docs, items):
    clean = decontamination.contamination_report(docs, items.limit(0))
    assert clean.filter("contaminated or n_hit > 0 or n_items > 0").count() == 0 and clean.count() == len(DOCS)
    assert decontamination.contamination_report(docs.limit(0), items).count() == 0


def test_toxicity_scores_when_all_labels_are_toxic(spark):
    table = spark.createDataFrame([(i, f"{WORDS[i % 9]} text {i}") for i in range(60)], "doc_id long, text string")
    labels = table.selectExpr("doc_id", "1 AS toxic")
    scores = [r["score"] for r in toxicity.toxicity_report(table, labels).collect()]
    assert len(scores) == 60 and all(0 <= s <= 1 for s in scores)
