"""Simple-8b: non-negative integers packed into 64-bit words, in blocks that decode at once.

The top four bits of a word select how many values share the other sixty. Every block of 1,024
values starts a new word at a known offset, so blocks are encoded and decoded side by side with
array operations. Values of sixty bits or more are written as 0 and listed as escapes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BLOCK = 1024
#: Values packed at once, in whole blocks; more would only take more memory.
PIECE = 512 * BLOCK
#: Values per word and bits per value, for selectors 0 to 13.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])


class Packed(NamedTuple):
    """Words, the first word of each block (and the end), escape positions and values."""

    size: int
    words: np.ndarray
    blocks: np.ndarray
    escaped: np.ndarray
    escapes: np.ndarray


def pack(values: np.ndarray) -> Packed:
    starts = range(0, max(len(values), 1), PIECE)
    pieces = [_pack_piece(values[start:start + PIECE]) for start in starts]
    words = np.cumsum([0, *(len(piece.words) for piece in pieces)])
    return Packed(
        len(values),
        np.concatenate([piece.words for piece in pieces]),
        np.append(np.concatenate([p.blocks[:-1] + n for p, n in zip(pieces, words)]), words[-1]),
        np.concatenate([piece.escaped + start for piece, start in zip(pieces, starts)]),
        np.concatenate([piece.escapes for piece in pieces]))


def _pack_piece(values: np.ndarray) -> Packed:
    values = np.asarray(values, np.uint64)
    size = len(values)
    n_blocks = -(-size // BLOCK)
    escaped = np.flatnonzero(values >> np.uint64(60)).astype(np.int64)
    padded = np.zeros((n_blocks, BLOCK + int(COUNTS[0])), np.uint64)
    padded[:, :BLOCK].flat[:size] = values
    escapes = values[escaped]
    padded[escaped // BLOCK, escaped % BLOCK] = 0
    # For every place the selector with most values that all fit. wide[n] holds the widest value
    # among the next n, for powers of two; two of them cover any count.
    narrow = padded if values.max(initial=0) >> np.uint64(32) else padded.astype(np.uint32)
    wide = {1: np.zeros(padded.shape, np.int8)}
    for bits in BITS[:-1]:
        wide[1] += narrow >= narrow.dtype.type(1 << int(bits))
    for n in (1, 2, 4, 8, 16):
        wide[2 * n] = wide[n].copy()
        np.maximum(wide[n][:, :-n], wide[n][:, n:], out=wide[2 * n][:, :-n])
    choice = np.full((n_blocks, BLOCK), len(COUNTS) - 1, np.int8)
    for selector in range(len(COUNTS) - 2, -1, -1):
        count = int(COUNTS[selector])
        part = wide[1 << (count.bit_length() - 1)]
        shift = count - (1 << (count.bit_length() - 1))
        widest = np.maximum(part[:, :BLOCK], part[:, shift:shift + BLOCK])
        choice[widest <= selector] = selector
    sizes = np.full(n_blocks, BLOCK)
    if n_blocks:
        sizes[-1] = size - BLOCK * (n_blocks - 1)
    block, at = np.arange(n_blocks), np.zeros(n_blocks, np.int64)
    places = [np.zeros(0, np.int64)]
    while len(block):  # the next word of every block at once
        places.append(block * BLOCK + at)
        at = at + COUNTS[choice[block, at]]
        going = at < sizes[block]
        block, at = block[going], at[going]
    starts = np.sort(np.concatenate(places))
    selectors = choice.reshape(-1)[starts]
    words = selectors.astype(np.uint64) << np.uint64(60)
    flat = padded.reshape(-1)
    starts_padded = starts + starts // BLOCK * (padded.shape[1] - BLOCK)
    for s in np.unique(selectors):
        mine = np.flatnonzero(selectors == s)
        for k in range(int(COUNTS[s])):
            words[mine] |= flat[starts_padded[mine] + k] << np.uint64(k * BITS[s])
    firsts = np.searchsorted(starts, np.arange(n_blocks + 1) * BLOCK)
    return Packed(size, words, firsts.astype(np.int64), escaped, escapes)


def unpack(packed: Packed) -> np.ndarray:
    out = np.zeros(packed.size, np.uint64)
    for start in range(0, packed.size, PIECE):
        blocks = packed.blocks[start // BLOCK:(start + PIECE) // BLOCK + 1]
        piece = out[start:start + PIECE]
        piece[:] = _unpack_blocks(packed.words[blocks[0]:blocks[-1]], blocks - blocks[0])[:len(piece)]
    out[packed.escaped] = packed.escapes
    return out


def _unpack_blocks(words: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Values of whole blocks, given the first word of each and the end."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(COUNTS[selector])])
    block = np.repeat(np.arange(len(blocks) - 1), np.diff(blocks))
    start = ends[:-1] - ends[blocks[block]] + block * BLOCK
    out = np.zeros(BLOCK * (len(blocks) - 1) + int(COUNTS[0]), np.uint64)
    limit = (block + 1) * BLOCK
    for s in np.unique(selector):
        mine = np.flatnonzero(selector == s)
        mask = np.uint64((1 << int(BITS[s])) - 1)
        for k in range(int(COUNTS[s])):
            inside = mine[start[mine] + k < limit[mine]]
            out[start[inside] + k] = (words[inside] >> np.uint64(k * BITS[s])) & mask
    return out


def to_bytes(arrays: list[np.ndarray], packed: Packed) -> bytes:
    """A file: a header of array lengths, 64-bit little-endian, then the arrays."""
    parts = [np.asarray(a, "<i8") for a in arrays]
    parts += [packed.words.astype("<u8"), packed.blocks.astype("<i8"),
              packed.escaped.astype("<i8"), packed.escapes.astype("<u8")]
    header = np.array([len(parts), packed.size, *map(len, parts)], "<i8")
    return b"".join(part.tobytes() for part in (header, *parts))


def from_bytes(content: bytes) -> tuple[list[np.ndarray], Packed]:
    count, size = np.frombuffer(content, "<i8", 2)
    lengths = np.frombuffer(content, "<i8", int(count), 16)
    at, parts = 16 + 8 * int(count), []
    for i, length in enumerate(lengths.tolist()):
        kind = "<u8" if i in (count - 4, count - 1) else "<i8"
        parts.append(np.frombuffer(content, kind, length, at))
        at += 8 * length
    return parts[:-4], Packed(int(size), *parts[-4:])
