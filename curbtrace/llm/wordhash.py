"""Words of whole Arrow text columns as numpy arrays: positions and 64-bit hashes.

Texts are handled as UTF-8 bytes, many at a time and never cut, so a task needs
memory for its longest document and little more.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once, few enough for a processor's cache; a longer document is handled alone.
SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit integers over all output bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base modulo 2**64, and their inverses."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        rows = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            row = np.full(size, base, np.uint64)
            row[0] = 1
            rows.append(np.multiply.accumulate(row))
        _powers = (rows[0], rows[1])
    return _powers[0][:n], _powers[1][:n]


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """``p`` with the hash of ``data[a:b]`` being ``(p[b] - p[a]) * inverse_power[a]``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(len(data))[0], out=sums[1:])
    return sums


@dataclass(frozen=True)
class Alphabet:
    """Which bytes make words, and what each byte is read as."""

    in_word: np.ndarray
    read_as: np.ndarray


def _alphabet(separators: str, lower: bool = True) -> Alphabet:
    in_word = np.ones(256, bool)
    in_word[list(separators.encode())] = False
    read_as = np.arange(256, dtype=np.uint8)
    read_as[65:91] += 32 * lower
    return Alphabet(in_word, read_as)


#: Words are runs without white space, A-Z read as a-z.
SPACED = _alphabet("\t\n\x0b\x0c\r ")
#: Words are runs without white space, read as they are.
EXACT = _alphabet("\t\n\x0b\x0c\r ", lower=False)
#: Words are runs of ASCII letters, ASCII digits and all other non-ASCII characters, A-Z read as a-z.
ALNUM = _alphabet("".join(map(chr, [*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])))


@dataclass(frozen=True)
class Words:
    """Words of the texts ``first`` to ``first + len(bounds) - 2`` of a column."""

    first: int
    #: Word index at which each text begins, and the total.
    bounds: np.ndarray
    hashes: np.ndarray
    #: Byte positions in ``data``.
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    #: Byte position at which each text begins, and the end.
    offsets: np.ndarray


def slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of first text, bytes, text offsets) of whole texts, about ``SLICE_BYTES`` at a time; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8) if column.buffers()[2] else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, side="right")) - 1)
        yield at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def words(column: pa.Array, alphabet: Alphabet) -> Iterator[Words]:
    """Hashed words of every text, in text order."""
    for first, data, offsets in slices(column):
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = alphabet.in_word[data]
        starts = inside[1:] & ~inside[:-1]
        ends = inside[:-1] & ~inside[1:]
        # A text's first byte begins a word even if the text before it ends in one.
        joints = offsets[1:-1]
        joints = joints[(joints > 0) & (joints < len(data))]
        joints = joints[inside[joints] & inside[joints + 1]]
        starts[joints] = True
        ends[joints] = True
        start, end = np.flatnonzero(starts), np.flatnonzero(ends)
        sums = prefix_hash(alphabet.read_as[data])
        inverse = powers(len(data) + 1)[1]
        hashes = mix((sums[end] - sums[start]) * inverse[start])
        yield Words(first, np.searchsorted(start, offsets), hashes, start, end, data, offsets)


def shingles(hashes: np.ndarray, bounds: np.ndarray, width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's ``width``-word shingles.

    A text of fewer words has its whole word sequence as its one shingle, a text without words none.
    """
    runs = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for k in range(width):
        runs += hashes[k : k + len(runs)] * powers(k + 1)[0][k]
    runs = mix(runs)
    new = np.ones(len(runs), bool)
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= width:
            own = runs[a : b - width + 1]
            own.sort()
            np.not_equal(own[1:], own[:-1], out=new[1 : len(own)])
            out.append(own[new[: len(own)]])
        elif b > a:
            out.append(mix(np.sum(hashes[a:b] * powers(b - a)[0], keepdims=True) + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def joined_words(w: Words, keep: np.ndarray) -> pa.Array:
    """Each text as those of its words that ``keep`` marks, joined by one space."""
    place = np.flatnonzero(keep)
    owner = np.searchsorted(w.bounds, place, side="right")
    last = np.append(owner[1:] != owner[:-1], True)[: len(place)]
    # The byte after a word that is not its text's last is white space; it becomes the one space.
    starts, ends = w.starts[place], w.ends[place] + ~last
    edges = np.zeros(len(w.data) + 2, np.int8)
    edges[starts] += 1
    np.subtract.at(edges, ends, 1)
    taken = np.cumsum(edges[:-2], dtype=np.int8).astype(bool) if len(w.data) else np.zeros(0, bool)
    data = w.data.copy()
    data[w.ends[place[~last]]] = 32
    sizes = np.concatenate([[0], np.cumsum(taken)])[w.offsets]
    return pa.Array.from_buffers(pa.large_string(), len(w.offsets) - 1, [None, pa.py_buffer(sizes.astype(np.int64).tobytes()), pa.py_buffer(data[taken].tobytes())])
