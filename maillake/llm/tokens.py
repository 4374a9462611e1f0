"""Token ids of whole texts, with each distinct piece of text encoded once per worker."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np

_BLANKS = " \n\t\r"
#: Latin letters, without the one whose lower case is two characters (U+0130).
_LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f"
#: White space, in Python's or Unicode's sense, other than the four plain blanks.
_OTHER_SPACE = re.compile(
    r"[\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
#: A run of Latin letters that ends before a blank or plain punctuation, or any other run.
_CHUNKS = re.compile(
    f"[{_BLANKS}]*(?:[{_LETTERS}]+(?=[{_BLANKS}.,;:!?#*$%&]|$)|[^{_BLANKS}]+)|[{_BLANKS}]+")
_SAFE_CUTS = re.compile(f"(?<=\\S)(?=[{_BLANKS}])")
_WORD = re.compile(f"[{_BLANKS}]*([{_LETTERS}]+)")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The definition of tokenizer ``name`` in ``folder`` (default: ``TOKENIZER_DIR``), as text."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def split_chunks(text: str) -> list[str]:
    """Cut a text before blanks that follow a visible character, and between letters and
    plain punctuation.

    The tokenizers start a new word at every such place whatever surrounds it, so the ids of
    the chunks, one after another, are the ids of the text.
    """
    if _OTHER_SPACE.search(text):
        return [c for c in _SAFE_CUTS.split(text) if c]
    return _CHUNKS.findall(text)


class _Codes(dict):
    """Numbers of chunks, given on first use; ``forms`` lists what the numbers stand for.

    With ``plain_words``, a word has one number whatever its case and the blanks before it.
    """

    def __init__(self, plain_words: bool):
        super().__init__()
        self.forms: dict[str, int] = {}
        self._plain_words = plain_words

    def __missing__(self, chunk: str) -> int:
        word = self._plain_words and _WORD.fullmatch(chunk)
        form = word[1].lower() if word else chunk
        self[chunk] = code = self.forms.setdefault(form, len(self.forms))
        return code


class ChunkEncoder:
    """Encodes texts through a cache from chunk to ids, emptied when it grows too large."""

    def __init__(self, definition: str, max_chunks: int = 1 << 19, max_ids: int = 1 << 23):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._max_chunks, self._max_ids = max_chunks, max_ids
        # Some tokenizers lower-case every text and drop its white space.
        marked, plain = self._tokenizer.encode_batch([f"{_BLANKS}TÀŽ", "tàž"], add_special_tokens=False)
        self._plain_words = marked.ids == plain.ids
        self._clear()

    def _clear(self) -> None:
        self._codes = _Codes(self._plain_words)
        self._ids = np.zeros(0, np.uint32)
        self._ends = np.zeros(1, np.int64)

    def _encode_forms(self, new: Iterator[str]) -> None:
        """Append the ids of new forms, a few thousand at a time: the tokenizer's results are large."""
        ids, counts = [self._ids], [np.zeros(0, np.int64)]
        while some := list(islice(new, 8192)):
            found = [e.ids for e in self._tokenizer.encode_batch(some, add_special_tokens=False)]
            counts.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32, int(counts[-1].sum())))
        self._ids = np.concatenate(ids)
        self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(np.concatenate(counts))])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the number of ids of each text."""
        if len(self._codes) > self._max_chunks or len(self._ids) > self._max_ids:
            self._clear()
        parts = [split_chunks(text) for text in texts]
        counts = np.fromiter(map(len, parts), np.int64, len(parts))
        forms = self._codes.forms
        known = len(forms)
        chunk = np.fromiter(map(self._codes.__getitem__, chain.from_iterable(parts)), np.int64,
                            int(counts.sum()))
        self._encode_forms(islice(forms, known, None))
        starts, sizes = self._ends[chunk], self._ends[chunk + 1] - self._ends[chunk]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        ids = self._ids[np.repeat(starts - (ends - sizes), sizes) + np.arange(total)]
        ends = np.concatenate([[0], ends])
        edges = ends[np.concatenate([[0], np.cumsum(counts)])]
        return ids, np.diff(edges)


@lru_cache(maxsize=2)
def encoder(definition: str) -> ChunkEncoder:
    """The encoder of this worker, kept warm between tasks."""
    return ChunkEncoder(definition)
