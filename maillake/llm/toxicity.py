"""Toxicity by non-negative positive-unlabelled learning.

Only confirmed toxic texts count as labelled; everything else, toxic or not, is unlabelled. A
linear model over words and word beginnings minimises the risk estimator that corrects the
unlabelled texts for the share of toxic ones among them (the class prior) and never lets the
corrected part fall below zero, which would be overfitting.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maillake.llm.labelled import held_out, training_rows
from maillake.llm.shared import in_batches, materialize, text_slices, with_workers

FEATURES = 1 << 18
WORDS = re.compile(r"\w+")


class ToxicityModel(NamedTuple):
    weights: np.ndarray
    bias: float


class _WordFeatures(dict):
    """Hashed features of a word: itself and its beginnings of four to eight characters."""

    def __missing__(self, word: str) -> list[int]:
        parts = [word, *(f"{word[:n]}*" for n in range(4, 9) if len(word) > n)]
        self[word] = found = [zlib.crc32(part.encode()) % FEATURES for part in parts]
        return found


class _Texts:
    """Feature values of texts: occurrences over the square root of the number of words."""

    def __init__(self, at: list[np.ndarray], values: list[np.ndarray]):
        self.at, self.values = at, values

    def __len__(self) -> int:
        return len(self.at)

    def rows(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        at = [self.at[i] for i in chosen]
        return (np.repeat(np.arange(len(at)), [len(a) for a in at]), np.concatenate(at),
                np.concatenate([self.values[i] for i in chosen]))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def feature_scale(n_toxic: int, n_unlabelled: int, in_toxic: np.ndarray, in_mixed: np.ndarray,
                  prior: float, telling: float = 1.5) -> np.ndarray:
    """Log ratio of each feature's frequency in toxic texts and in the clean part of the unlabelled ones.

    ``in_toxic`` and ``in_mixed`` count the texts that have the feature. It is 0, so that the feature
    is left out, below ``telling`` and for features in fewer than three texts.
    """
    share, overall = (in_toxic + .5) / (n_toxic + 1), (in_mixed + .5) / (n_unlabelled + 1)
    clean = np.maximum((overall - prior * share) / (1 - prior), .5 / n_unlabelled)
    scale = np.log(share / clean)
    scale[(in_toxic + in_mixed < 3) | (np.abs(scale) < telling)] = 0
    return scale


def train(positive: _Texts, mixed: _Texts, scale: np.ndarray, prior: float, epochs: int = 10,
          step: float = 0.05, most_lift: float = 0.8) -> ToxicityModel:
    """Fit the model with the non-negative risk estimator and the logistic loss.

    ``positive`` are confirmed toxic texts and ``mixed`` unlabelled ones, neither of them empty. Toxic
    texts among the unlabelled ones pull scores down, so these are lifted at the end, by at most
    ``most_lift``, until the share of unlabelled texts that score 0.5 or more is the prior.
    """
    weights, bias = np.zeros(FEATURES), 0.0
    squares, bias_squares = np.full(FEATURES, 1e-8), 1e-8
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        order = rng.permutation(len(mixed))
        for start in range(0, len(order), 256):
            some, few = order[start:start + 256], rng.integers(0, len(positive), min(len(positive), 64))
            rows, at, values = mixed.rows(some)
            rows_p, at_p, values_p = positive.rows(few)
            values, values_p = values * scale[at], values_p * scale[at_p]
            score = np.bincount(rows, weights[at] * values, len(some)) + bias
            score_p = np.bincount(rows_p, weights[at_p] * values_p, len(few)) + bias
            as_clean = np.logaddexp(0, score).mean() - prior * np.logaddexp(0, score_p).mean()
            if as_clean >= 0:
                slope, slope_p = _sigmoid(score) / len(some), np.full(len(few), -prior / len(few))
            else:  # step back from the overfitted part
                slope, slope_p = -_sigmoid(score) / len(some), prior * _sigmoid(score_p) / len(few)
            gradient = (np.bincount(at, slope[rows] * values, FEATURES)
                        + np.bincount(at_p, slope_p[rows_p] * values_p, FEATURES))
            bias_gradient = slope.sum() + slope_p.sum()
            squares += gradient ** 2
            bias_squares += bias_gradient ** 2
            weights -= step * gradient / np.sqrt(squares)
            bias -= step * bias_gradient / np.sqrt(bias_squares)
    weights *= scale
    rows, at, values = mixed.rows(np.arange(len(mixed)))
    cut = np.quantile(np.bincount(rows, weights[at] * values, len(mixed)) + bias, 1 - prior)
    return ToxicityModel(weights, float(bias + np.clip(-cut, 0, most_lift)))


class _WordWeights(dict):
    """What one occurrence of a word adds, computed once per word and worker."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self._weights, self._features = weights, _WordFeatures()

    def __missing__(self, word: str) -> float:
        if len(self) > 1_000_000:
            self.clear()
        self[word] = value = float(self._weights[self._features.__missing__(word)].sum())
        self._features.clear()
        return value


def score_texts(model: ToxicityModel, texts: list[str], known: _WordWeights) -> np.ndarray:
    scores = []
    for text in texts:
        words = WORDS.findall(text.lower())
        scores.append(sum(map(known.__getitem__, words)) / max(len(words), 1) ** .5)
    return _sigmoid(np.array(scores) + model.bias)


def _training_features(texts: DataFrame) -> DataFrame:
    """Features of training texts (``toxic``, ``text``), counted on the executors and stored."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        features = _WordFeatures()
        for batch, texts in text_slices(batches):
            for text, toxic, turn in zip(texts, *[batch.column(c).to_pylist() for c in ("toxic", "turn")]):
                words = WORDS.findall(text.lower())
                at, counts = np.unique(
                    np.array([f for w in words for f in features[w]], np.int32), return_counts=True)
                yield toxic, turn, at, (counts / np.sqrt(max(len(words), 1))).astype(np.float32)
            features.clear()

    rows = texts.select("toxic", "text", F.xxhash64("text").alias("turn"))
    return materialize(with_workers(rows).mapInArrow(in_batches(count, [
        ("toxic", pa.bool_()), ("turn", pa.int64()), ("at", pa.list_(pa.int32())),
        ("values", pa.list_(pa.float32()))]),
        "toxic boolean, turn long, at array<int>, values array<float>"), "toxicity-features")


def _telling_texts(features: DataFrame, scale: np.ndarray) -> _Texts:
    """Training texts with their telling features only, in an order that is the same every time."""
    telling = features.sparkSession.sparkContext.broadcast(scale != 0)

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for turn, at, values in zip(*[batch.column(c).to_pylist() for c in ("turn", "at", "values")]):
                at = np.array(at, np.int32)
                kept = telling.value[at]
                yield turn, at[kept], np.array(values, np.float32)[kept]

    found = features.select("turn", "at", "values").mapInArrow(in_batches(choose, [
        ("turn", pa.int64()), ("at", pa.list_(pa.int32())), ("values", pa.list_(pa.float32()))]),
        "turn long, at array<int>, values array<float>").toArrow().sort_by("turn").combine_chunks()
    return _Texts(*[[row.values.to_numpy(zero_copy_only=False) for row in found.column(c)]
                    for c in ("at", "values")])


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_toxic: int = 4000,
                 max_unlabelled: int = 8000) -> ToxicityModel:
    """Train from at most ``max_toxic`` confirmed and ``max_unlabelled`` unlabelled texts.

    The class prior is the share of toxic documents among the labelled ones outside the
    held-out fold, at most 0.99. The driver gets the telling features of these texts, not the texts.
    With no toxic or no unlabelled text, every text scores the prior.
    """
    seen = labels.filter(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
    prior = min(seen.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0, .99)
    toxic = training_rows(docs, labels.filter("toxic = 1 or toxic is null"), "toxic", max_toxic)
    others = docs.select("doc_id", F.lit(0).alias("unlabelled")).filter("doc_id is not null")
    mixed = training_rows(docs, others, "unlabelled", max_unlabelled)
    features = _training_features(toxic.select(F.lit(True).alias("toxic"), "text").unionByName(
        mixed.select(F.lit(False).alias("toxic"), "text")))
    sizes = {r["toxic"]: r["count"] for r in features.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(np.zeros(FEATURES), float(np.log(max(prior, 1e-6) / (1 - prior))))
    texts_with = {toxic: np.zeros(FEATURES) for toxic in sizes}
    counts = features.select("toxic", F.explode("at").alias("at")).groupBy("toxic", "at").count().toArrow()
    of_toxic, at, count = [counts.column(c).to_numpy() for c in ("toxic", "at", "count")]
    for toxic, found in texts_with.items():
        found[at[of_toxic == toxic]] = count[of_toxic == toxic]
    scale = feature_scale(sizes[True], sizes[False], texts_with[True], texts_with[False], prior)
    return train(_telling_texts(features.filter("toxic"), scale),
                 _telling_texts(features.filter("not toxic"), scale), scale, prior)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1) to the whole text of every row; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        known = _WordWeights(fitted.weights)
        for batch, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("kept"), pa.array(score_texts(fitted, texts, known))],
                names=["kept", "toxicity"])

    return with_workers(docs).mapInArrow(
        score, docs.select("kept").schema.add("toxicity", "double"))


def toxicity_report(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Score and verdict of every document; repeated rows are scored each.

    A model trained without any toxic label gives every document the prior. Labels, language,
    source and id are not inputs of a score; columns other than ``doc_id`` and ``text`` are ignored.
    """
    rows = docs.select(F.col("doc_id").alias("kept"), "text")
    return score_toxicity(rows, fit_toxicity(docs, labels)).select(
        F.col("kept").alias("doc_id"), held_out(F.col("kept")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= threshold).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents below ``threshold``, with all their columns."""
    rows = docs.select(F.struct(*docs.columns).alias("kept"), "text")
    scored = score_toxicity(rows, fit_toxicity(docs, labels))
    return scored.filter(F.col("toxicity") < threshold).select("kept.*")
