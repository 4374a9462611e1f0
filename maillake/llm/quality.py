"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages and only the document has a label. Every passage is encoded from
measurable traits of its writing; gated attention learns which passages decide; the attention-
weighted sum of the encodings is scored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maillake.llm.labelled import held_out, training_rows
from maillake.llm.shared import text_slices, with_workers

PASSAGE_WORDS = 128
SYMBOLS = re.compile(r"[^\w\s.,;:'\"-]")
UPPER = re.compile(r"[A-ZÀ-ÖØ-Þ]")
DIGITS = re.compile(r"\d")
TRAITS = 9


def passage_traits(text: str) -> np.ndarray:
    """One row of traits per passage of 128 words; an empty text is one empty passage."""
    words = text.split()
    rows = []
    for start in range(0, max(len(words), 1), PASSAGE_WORDS):
        part = words[start:start + PASSAGE_WORDS]
        joined = " ".join(part)
        n, size = max(len(part), 1), max(len(joined), 1)
        counts = Counter(part)
        pairs = len(set(zip(part, part[1:])))
        rows.append((
            len(part) / PASSAGE_WORDS, len(SYMBOLS.findall(joined)) / n,
            len(UPPER.findall(joined)) / size, len(DIGITS.findall(joined)) / size,
            len(counts) / n, max(counts.values(), default=0) / n, pairs / max(len(part) - 1, 1),
            min(size / n, 40) / 10, np.log1p(len(words)) / 10))
    return np.array(rows)


class AttentionModel:
    """Encoder, gated attention and scorer, trained together on whole bags with Adam."""

    def __init__(self, hidden: int = 16, attention: int = 8):
        rng = np.random.default_rng(0)
        self.mean, self.scale = np.zeros(TRAITS), np.ones(TRAITS)
        self.p = {name: rng.normal(0, rows ** -.5, (rows, columns)) for name, rows, columns in (
            ("encode", TRAITS + 1, hidden), ("tanh", hidden, attention),
            ("gate", hidden, attention), ("attend", attention, 1), ("score", hidden + 1, 1))}

    def forward(self, traits: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, dict]:
        """Probability of good quality per bag; ``starts`` are the bags' first passages."""
        p, sizes = self.p, np.diff(np.append(starts, len(traits)))
        x = np.column_stack([np.clip((traits - self.mean) / self.scale, -8, 8),
                             np.ones(len(traits))])
        h = np.tanh(x @ p["encode"])
        t, g = np.tanh(h @ p["tanh"]), 1 / (1 + np.exp(-h @ p["gate"]))
        e = ((t * g) @ p["attend"])[:, 0]
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, starts), sizes))
        a = e / np.repeat(np.add.reduceat(e, starts), sizes)
        z = np.column_stack([np.add.reduceat(a[:, None] * h, starts), np.ones(len(starts))])
        y = 1 / (1 + np.exp(-np.clip(z @ p["score"], -30, 30)[:, 0]))
        return y, {"x": x, "h": h, "t": t, "g": g, "a": a, "z": z, "sizes": sizes}

    def _gradients(self, y: np.ndarray, labels: np.ndarray, starts: np.ndarray, c: dict) -> dict:
        p, h, t, g, a = self.p, c["h"], c["t"], c["g"], c["a"]
        d = ((y - labels) / len(y))[:, None]
        dz = np.repeat(d @ p["score"][:-1].T, c["sizes"], axis=0)
        da = (dz * h).sum(1)
        de = a * (da - np.repeat(np.add.reduceat(a * da, starts), c["sizes"]))
        dtg = de[:, None] @ p["attend"].T
        dt, dg = dtg * g * (1 - t ** 2), dtg * t * g * (1 - g)
        dh = (a[:, None] * dz + dt @ p["tanh"].T + dg @ p["gate"].T) * (1 - h ** 2)
        return {"score": c["z"].T @ d, "attend": (t * g).T @ de[:, None],
                "tanh": h.T @ dt, "gate": h.T @ dg, "encode": c["x"].T @ dh}

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, epochs: int = 60,
            step: float = 0.01) -> AttentionModel:
        everything = np.concatenate(bags)
        self.mean, self.scale = everything.mean(0), everything.std(0) + 1e-3
        first = {k: np.zeros_like(v) for k, v in self.p.items()}
        second = {k: np.zeros_like(v) for k, v in self.p.items()}
        rng, n = np.random.default_rng(0), 0
        for _ in range(epochs):
            order = rng.permutation(len(bags))
            for at in range(0, len(order), 64):
                some = order[at:at + 64]
                starts = np.cumsum([0, *(len(bags[i]) for i in some[:-1])])
                y, cache = self.forward(np.concatenate([bags[i] for i in some]), starts)
                n += 1
                for k, d in self._gradients(y, labels[some], starts, cache).items():
                    first[k] += .1 * (d - first[k])
                    second[k] += .001 * (d * d - second[k])
                    self.p[k] -= step * (first[k] / (1 - .9 ** n)
                                         / (np.sqrt(second[k] / (1 - .999 ** n)) + 1e-8))
        return self


def fit_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 5000) -> AttentionModel | float:
    """Train from at most ``max_labelled`` labelled texts outside the held-out fold.

    Traits are measured by the executors. If only one label occurs there is nothing to tell
    apart, and the share of good documents (1 with no labels at all) stands for every score.
    """
    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array([passage_traits(t).ravel() for t in texts], pa.list_(pa.float64())),
                 batch.column("label").cast(pa.float64())], names=["traits", "label"])

    chosen = training_rows(docs, labels, "quality", max_labelled)
    rows = with_workers(chosen).mapInArrow(measure, "traits array<double>, label double").collect()
    marks = np.array([r["label"] for r in rows])
    if len(np.unique(marks)) < 2:
        return float(marks.mean()) if len(marks) else 1.0
    return AttentionModel().fit([np.array(r["traits"]).reshape(-1, TRAITS) for r in rows], marks)


def quality_report(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score (higher: better) and verdict of the whole text of every document.

    A null text counts as empty; repeated rows are scored each. Labels, language, source and id are
    not inputs of a score; columns other than ``doc_id`` and ``text`` are ignored.
    """
    model = fit_quality(docs, labels)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            if isinstance(model, float):
                found = np.full(len(texts), model)
            else:
                bags = [passage_traits(text) for text in texts]
                found, _ = model.forward(np.concatenate(bags),
                                         np.cumsum([0, *map(len, bags[:-1])]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)],
                                             names=["doc_id", "score"])

    rows = with_workers(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    return rows.mapInArrow(score, "doc_id long, score double").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
