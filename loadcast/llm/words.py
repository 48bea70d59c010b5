"""Word and shingle hashing over Arrow string columns, vectorised with numpy.

Words are runs of characters other than ASCII white space. All functions work
on the UTF-8 bytes of many texts at once, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at a time; a longer text is hashed alone.
BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Each byte, with A-Z as a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_RNG = np.random.default_rng(20240607)
_BYTE_CODE = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C13)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C13, -1, 1 << 64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power(kind: str, n: int) -> np.ndarray:
    """The first n powers of the hash's step, or of its inverse, modulo 2**64."""
    if len(_powers[kind]) < n:
        steps = np.full(max(n, BLOCK_BYTES), _STEP if kind == "up" else _STEP_INVERSE, np.uint64)
        steps[0] = 1
        powers = np.multiply.accumulate(steps)
        if n > 4 * BLOCK_BYTES:  # of one very long text: not kept
            return powers
        _powers[kind] = powers
    return _powers[kind][:n]


def text_blocks(texts: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES) -> Iterator[
        tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, UTF-8 bytes, text offsets in them) of runs of whole texts.

    A null text counts as empty.
    """
    first = 0
    for part in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        part = part.fill_null("").cast(pa.large_string())
        if not len(part):
            continue
        offsets = np.frombuffer(part.buffers()[1], np.int64)[part.offset:part.offset + len(part) + 1]
        data = np.frombuffer(part.buffers()[2] or b"", np.uint8)
        i = 0
        while i < len(part):
            j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + block_bytes, "right")) - 1)
            yield first + i, data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
            i = j
        first += len(part)


def word_spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words begin and end, given which bytes belong to words; no word crosses two texts."""
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(inside))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of spans of bytes, each the same wherever it stands."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[data] * _power("up", len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power("down", max(1, len(data)))[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and for each text the index of its first word (one more at the end).

    Capital letters A-Z count as small ones unless ``fold_case`` is off.
    """
    starts, ends = word_spans(~_SPACE[data], offsets)
    return span_hashes(LOWER[data] if fold_case else data, starts, ends), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``width`` words.

    A text with fewer words has one shingle of them all; without words it has none.
    """
    factor = np.uint64(0xD1342543DE82EF95)
    for _, data, offsets in text_blocks(texts):
        words, first = word_hashes(data, offsets)
        n = max(0, len(words) - width + 1)
        runs = np.zeros(n, np.uint64)
        for k in range(width):
            runs = runs * factor + words[k:k + n]
        runs = mix(runs)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if b - a >= width:
                found = np.sort(runs[a:b - width + 1])
                keep = np.ones(len(found), bool)
                np.not_equal(found[1:], found[:-1], out=keep[1:])
                yield found[keep]
            elif b > a:
                whole = np.full(1, b - a, np.uint64)
                for w in words[a:b]:
                    whole = whole * factor + w
                yield mix(whole)
            else:
                yield np.zeros(0, np.uint64)
