"""Fast tokenization of Arrow string columns with a tokenizer file, by distinct word.

Tokenizers that split at white space give a word the same ids wherever it stands. Texts are
therefore cut between words, each distinct piece is encoded once, and the ids of whole texts
are put together from the pieces with numpy. The result equals encoding each whole text.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from loadcast.llm.words import span_hashes, text_blocks

#: Pieces whose ids a worker remembers between blocks of text, and between tasks.
KNOWN_PIECES = 1_000_000
#: Bytes of text put together at a time; a longer text is encoded alone.
ENCODED_BYTES = 1 << 22


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


_ENDS_WORD = np.zeros(256, bool)
_ENDS_WORD[list(b",.!?;:)")] = True
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions where texts can be cut without changing any token.

    These are their beginnings, white space after a character that surely isn't any, a letter
    after a single line break, and a punctuation mark after a letter of ASCII.
    """
    before = np.zeros(len(data), bool)
    before[1:] = (data[:-1] > 32) & (data[:-1] != 127)
    before[2:] &= data[:-2] != 0xC2  # a character of two bytes, such as a no-break space
    before[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)  # of three bytes, such as other wide spaces
    line = (data == 10) & before
    cut = ((data == 32) & before) | line
    letter = _LETTER[data]
    cut[1:] |= (letter[1:] & line[:-1]) | (_ENDS_WORD[data[1:]] & letter[:-1])
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    cut[begins] = True
    return np.flatnonzero(cut)


class TextEncoder:
    """Encodes texts with a ``tokenizers`` file and ends each with ``end_id``.

    It remembers the ids of up to ``KNOWN_PIECES`` pieces by 64-bit hash, some 30 bytes for each. When they
    get more, the half that was used least is forgotten.
    """

    def __init__(self, path: str, end_id: int):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._end = pa.array([[end_id]], pa.list_(pa.uint32()))
        self._hashes = np.zeros(0, np.uint64)  # of known pieces, ascending
        self._place = np.zeros(0, np.int32)  # of their ids
        self._uses = np.zeros(0, np.int64)
        self._ids = self._end  # of pieces by place; the end of a text comes first

    def _forget(self) -> None:
        """Keep the pieces used most, and count them anew."""
        kept = np.sort(np.argpartition(-self._uses, KNOWN_PIECES // 2)[:KNOWN_PIECES // 2])
        self._ids = pa.concat_arrays([self._end, self._ids.take(pa.array(self._place[kept]))])
        self._hashes, self._uses = self._hashes[kept], np.zeros(len(kept), np.int64)
        self._place = np.arange(1, len(kept) + 1, dtype=np.int32)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """The ids of each piece, encoded on its own."""
        parts = [pa.array([], pa.list_(pa.uint32()))]
        for at in range(0, len(pieces), 20_000):
            part = pieces.slice(at, 20_000).to_pylist()
            found = self._tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            lengths = np.bincount(np.array(found.word_ids, np.int64), minlength=len(part))
            parts.append(pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()),
                                                  pa.array(found.ids, pa.uint32())))
        return pa.concat_arrays(parts)

    def _learn(self, pieces: pa.Array, times: np.ndarray) -> np.ndarray:
        """The place of the ids of each of these distinct pieces, which occur so many times."""
        if len(self._hashes) > KNOWN_PIECES:
            self._forget()
        if not len(pieces):
            return np.zeros(0, np.int32)
        edges = np.frombuffer(pieces.buffers()[1], np.int64)[:len(pieces) + 1]
        hashes = span_hashes(np.frombuffer(pieces.buffers()[2], np.uint8)[:edges[-1]], edges[:-1], edges[1:])
        order = np.argsort(hashes)  # ascending, as the known ones are
        hashes = hashes[order]
        at = np.searchsorted(self._hashes, hashes)
        new = np.append(self._hashes, np.uint64(0))[at] != hashes
        new |= at == len(self._hashes)
        if new.any():
            places = np.arange(len(self._ids), len(self._ids) + int(new.sum()), dtype=np.int32)
            self._ids = pa.concat_arrays([self._ids, self._encode_pieces(pieces.take(pa.array(order[new])))])
            self._place = np.insert(self._place, at[new], places)
            self._uses = np.insert(self._uses, at[new], 0)
            self._hashes = np.insert(self._hashes, at[new], hashes[new])
            at += np.cumsum(new) - new
        self._uses[at] += times[order]
        found = np.empty(len(order), np.int32)
        found[order] = self._place[at]
        return found

    def encode(self, texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(index of the first text, ids, id offsets of the texts) of runs of whole texts."""
        for first, data, offsets in text_blocks(texts, ENCODED_BYTES):
            starts = piece_starts(data, offsets)
            edges = np.append(starts, len(data)).astype(np.int64)
            pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(edges),
                                                      pa.py_buffer(data)).dictionary_encode()
            which = pieces.indices.to_numpy()
            places = self._learn(pieces.dictionary, np.bincount(which, minlength=len(pieces.dictionary)))[which]
            behind = np.searchsorted(starts, offsets[1:])  # the end of a text comes behind its last piece
            ids = self._ids.take(pa.array(np.insert(places, behind, 0)))
            ends = np.frombuffer(ids.buffers()[1], np.int32)[:len(ids) + 1]
            yield (first, ids.values.to_numpy(),
                   np.concatenate([[0], ends[behind + np.arange(1, len(offsets))]]).astype(np.int64))


@functools.lru_cache(maxsize=1)
def worker_encoder(path: str, end_id: int) -> TextEncoder:
    """The encoder that this Python worker's tasks share, with the pieces they have learnt."""
    return TextEncoder(path, end_id)
