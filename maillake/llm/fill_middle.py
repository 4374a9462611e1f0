"""Fill-in-the-middle training texts, assembled by a secondary sort.

A document is cut into a prefix, a middle and a suffix, which a model learns to complete in another
order. Every part is emitted in pieces of a few thousand units, keyed by document and by their place
in the output. Partitioning by document and sorting each partition by that place (the DataFrame form
of ``repartitionAndSortWithinPartitions``) puts the pieces in order, so that writers and digests take
them one after another and no task holds a whole long document. To restore the original, the same
partitions are sorted again, by the place that each piece of the output has in it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maillake.llm.shared import in_batches, text_slices, with_workers

#: Units (a word with the blanks before it, or blanks that end the text) in one piece.
PIECE_UNITS = 8192
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Parts of the original in the order in which each form writes them, with their markers.
FORMS = {"psm": ((PREFIX, 0), (SUFFIX, 2), (MIDDLE, 1)), "spm": ((SUFFIX, 2), (PREFIX, 0), (MIDDLE, 1))}
ORIGINAL_PART = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
#: Places of a document's parts in its original are so far apart.
PART_PLACES = 1 << 40

_IS_BLANK = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_ABOUT = ["row", "doc_id", "n", "form", "prefix_chars", "middle_chars"]
PIECES = ("row long, doc_id long, n long, form string, prefix_chars long, middle_chars long, "
          "place long, piece binary")


class Cut(NamedTuple):
    """How one document is written: ``parts`` are byte ranges of prefix, middle and suffix."""

    n: int
    form: str
    parts: list[np.ndarray]


def unit_ends(data: np.ndarray) -> np.ndarray:
    """Where the units of a text end, given as its UTF-8 bytes."""
    blank = _IS_BLANK[data]
    ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    return np.append(ends, len(data)) if len(data) else ends


def cut_text(data: bytes, draws: tuple[int, int, int, int], rate: int, suffix_first: int) -> Cut:
    """Cut points and form of a text by four random ``draws``.

    ``rate`` percent of texts are rearranged, ``suffix_first`` percent of them with the suffix first.
    Each part is given by its bounds in bytes, with further ones every ``PIECE_UNITS`` units.
    """
    ends = np.concatenate([[0], unit_ends(np.frombuffer(data, np.uint8))])
    n, (one, two, chance, order) = len(ends) - 1, draws
    if not data or chance % 100 >= rate or any(m in data for m in ORIGINAL_PART):
        cuts, form = [0, n], "plain"
    else:
        cuts = [0, *sorted((one % (n + 1), two % (n + 1))), n]
        form = "spm" if order % 100 < suffix_first else "psm"
    return Cut(n, form, [ends[[*range(a, b, PIECE_UNITS), b]] for a, b in zip(cuts, cuts[1:])])


def _characters(data: bytes) -> int:
    return len(data) - int(np.count_nonzero(np.frombuffer(data, np.uint8) >> 6 == 2))


def _written(data: bytes, cut: Cut) -> Iterator[bytes]:
    """The pieces of the output in order, markers apart."""
    for marker, part in FORMS.get(cut.form, ((None, 0),)):
        if marker:
            yield marker
        bounds = cut.parts[part]
        for a, b in zip(bounds, bounds[1:]):
            yield data[a:b]
    if not data:
        yield b""


def _draw(doc_id: Column, seed: int, nth: int) -> Column:
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * nth + 1, 8), 16, 10).cast("long")


def fill_middle_pieces(docs: DataFrame, rate: int = 50, suffix_first: int = 80,
                       seed: int = 42) -> DataFrame:
    """The rearranged texts as rows (document, ``place``, ``piece``), in order in each partition.

    All pieces of a document lie in one partition, one after another. ``row`` tells rows of ``docs``
    apart, so repeated rows and ids, and rows without an id, are each written; a null text counts as
    empty. Texts that are empty or hold a marker, and all but ``rate`` percent of the others, stay
    as they are: their form is ``plain`` and their character counts are null. Columns other than
    ``doc_id`` and ``text`` are ignored; an empty table gives no rows.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text",
                       *[_draw(F.col("doc_id"), seed, i).alias(f"draw{i}") for i in range(4)])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            draws = zip(*[batch.column(f"draw{i}").to_pylist() for i in range(4)])
            source, about, places, pieces = [], [], [], []
            for i, (text, drawn) in enumerate(zip(texts, draws)):
                data = text.encode()
                found = cut_text(data, drawn, rate, suffix_first)
                sizes = [None, None] if found.form == "plain" else [
                    _characters(data[part[0]:part[-1]]) for part in found.parts[:2]]
                written = list(_written(data, found))
                source += [i] * len(written)
                about += [(found.n, found.form, *sizes)] * len(written)
                places += range(len(written))
                pieces += written
            n, form, *sizes = zip(*about)
            yield pa.RecordBatch.from_arrays([
                batch.column("row").take(pa.array(source)), batch.column("doc_id").take(pa.array(source)),
                pa.array(n, pa.int64()), pa.array(form), *[pa.array(s, pa.int64()) for s in sizes],
                pa.array(places, pa.int64()), pa.array(pieces, pa.binary())], names=[*_ABOUT, "place", "piece"])

    cut_rows = with_workers(rows).mapInArrow(cut, PIECES)
    return cut_rows.repartition("row").sortWithinPartitions("row", "place")


def _documents(batches: Iterable[pa.RecordBatch], columns: list[str]) -> Iterator[tuple[tuple, Iterator]]:
    """Each document of sorted pieces with its rows, read as they come."""
    rows = (row for batch in batches for row in zip(*[batch.column(c).to_pylist() for c in columns]))
    return groupby(rows, itemgetter(slice(0, len(_ABOUT))))


def fill_middle_texts(pieces: DataFrame) -> DataFrame:
    """Whole texts, one row per document, from the result of ``fill_middle_pieces``."""

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for about, rows in _documents(batches, [*_ABOUT, "piece"]):
            yield *about, b"".join(row[-1] for row in rows).decode()

    return pieces.mapInArrow(in_batches(join, [
        *[(c, pa.string() if c == "form" else pa.int64()) for c in _ABOUT], ("text", pa.string())]),
        PIECES.partition(", place")[0] + ", text string")


def restored_pieces(pieces: DataFrame) -> DataFrame:
    """The original texts, in the form of ``fill_middle_pieces``, read from the output alone.

    The markers met in the output tell which part of the original follows. ``output_sha256`` is that
    of the output; it stands in a first row of each document that has an empty piece.
    """

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for about, rows in _documents(batches, [*_ABOUT, "piece"]):
            digest, at = hashlib.sha256(), 0
            for *_, piece in rows:
                digest.update(piece)
                if about[3] != "plain" and piece in ORIGINAL_PART:
                    at = ORIGINAL_PART[piece] * PART_PLACES
                    continue
                at += 1
                yield *about, at, piece, None
            yield *about, -1, b"", digest.hexdigest()

    placed = pieces.mapInArrow(in_batches(place, [
        *[(c, pa.string() if c == "form" else pa.int64()) for c in [*_ABOUT, "place"]],
        ("piece", pa.binary()), ("output_sha256", pa.string())]), f"{PIECES}, output_sha256 string")
    return placed.sortWithinPartitions("row", "place")


def fill_middle_report(docs: DataFrame, rate: int = 50, suffix_first: int = 80,
                       seed: int = 42) -> DataFrame:
    """Form, sizes and SHA-256 of every rearranged text, and that of the text restored from it."""

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for about, rows in _documents(batches, [*_ABOUT, "piece", "output_sha256"]):
            digest, output = hashlib.sha256(), None
            for *_, piece, found in rows:
                digest.update(piece)
                output = output or found
            yield *about[1:], output, digest.hexdigest()

    restored = restored_pieces(fill_middle_pieces(docs, rate, suffix_first, seed))
    return restored.mapInArrow(in_batches(digests, [
        *[(c, pa.string() if c == "form" else pa.int64()) for c in _ABOUT[1:]],
        ("output_sha256", pa.string()), ("restored_sha256", pa.string())]),
        "doc_id long, n long, form string, prefix_chars long, middle_chars long, "
        "output_sha256 string, restored_sha256 string")
