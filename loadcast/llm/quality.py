"""Quality rules by compression bands.

Text compresses about as well as other text of its length. Repetitive text compresses far
better, and text without structure, such as encoded data, far worse. The rules compare each
text's zstandard ratio (bytes over compressed bytes) with a band for its length, as a whole and
in chunks of fixed size, so that a long document can't hide a repetitive part. Simple counts of
words, symbols and repeats come with the verdict.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from loadcast.llm.words import word_hashes
from loadcast.sources.tables import read_table

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Bands:
    """Accepted ratios. ``by_bytes`` has (bytes at least, least ratio, most ratio), ascending.

    Prose reaches about 1.4 in a few hundred bytes, 2 in a few thousand and 2.3 to 3.3 in long
    texts. Base64 reaches 1.18 in 512 bytes, 1.25 in 1024, 1.31 in 4096 and never more than 1.34,
    so the lower limits lie between the two. Hexadecimal digits compress nearly as well as prose
    and can't be told from it by ratio. Chunks of prose stay below 3, and those that repeat a
    passage of up to half their size lie above 3.6. Longer passages only raise the whole ratio.
    """

    by_bytes: tuple[tuple[int, float, float], ...] = (
        (0, 0.0, 2.5), (256, 1.2, 3.0), (512, 1.3, 3.0), (1024, 1.4, 3.5), (4096, 1.45, 3.5))
    chunk_bytes: int = 4096
    chunk_band: tuple[float, float] = (1.45, 3.4)
    #: Share of a text's chunks that may lie outside the chunk band.
    odd_chunks: float = 0.1
    #: The end of a longer text, in bytes, must not compress worse than a text of that length may.
    end_bytes: int = 1024
    level: int = 3


def count_words(data: np.ndarray) -> tuple[int, int]:
    """Words of one text, and words inside three-word windows that occur twice or more in it."""
    words, _ = word_hashes(data, np.array([0, len(data)]), fold_case=False)
    if len(words) < 4:
        return len(words), 0
    windows = (words[:-2] * np.uint64(3) + words[1:-1]) * np.uint64(0x9E3779B97F4A7C15) ^ words[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    repeated = np.zeros(len(words) + 2, bool)
    for found in (order[1:][same], order[:-1][same]):
        for k in range(3):
            repeated[found + k] = True
    return len(words), int(repeated.sum())


def describe(text: str | None, bands: Bands, press: zstandard.ZstdCompressor) -> tuple:
    """The columns of ``judge`` for one text."""
    text = text or ""
    raw = text.encode()
    n_words, n_repeat_words = count_words(np.frombuffer(raw, np.uint8))
    lines = [x for x in raw.split(b"\n") if x.strip()]
    base_failed = n_words < 50 or 100 * n_repeat_words > 50 * n_words
    ratio = len(raw) / len(press.compress(raw)) if raw else 0.0
    _, least, most = [b for b in bands.by_bytes if b[0] <= len(raw)][-1]
    size = bands.chunk_bytes
    starts = [*range(0, len(raw) - size + 1, size)]
    if len(raw) > size and len(raw) % size:
        starts.append(len(raw) - size)  # the last chunk ends where the text does
    ratios = [size / len(press.compress(raw[at:at + size])) for at in starts]
    end = raw[-bands.end_bytes:]
    least_end = [b for b in bands.by_bytes if b[0] <= len(end)][-1][1]
    end_pressed_well = len(raw) <= len(end) or len(end) >= least_end * len(press.compress(end))
    odd = sum(not bands.chunk_band[0] <= r <= bands.chunk_band[1] for r in ratios)
    pressed_well = end_pressed_well and least <= ratio <= most and odd <= bands.odd_chunks * len(ratios)
    return (n_words, len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), n_repeat_words, base_failed, pressed_well and not base_failed, ratio,
            len(ratios), odd)


RESULT = {"n_words": "bigint", "word_chars": "bigint", "n_symbols": "bigint", "n_dup_lines": "bigint",
          "n_repeat_words": "bigint", "base_failed": "boolean", "kept": "boolean", "ratio": "double",
          "n_chunks": "bigint", "odd_chunks": "bigint"}


def judge(docs: DataFrame, bands: Bands = Bands()) -> DataFrame:
    """(doc_id, counts, base_failed, kept, ratios) of every row of ``docs``, by its whole text.

    Words are separated by ASCII white space. ``base_failed`` marks texts with fewer than 50 words
    or with more than half of their words in repeated three-word windows; a null or empty text
    has no words and fails. ``kept`` texts pass that and lie in their compression bands. Rows
    are judged one by one, so repeated rows get the same verdict; other columns are ignored.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=bands.level)
        for batch in batches:
            found = [describe(text.as_py(), bands, press) for text in batch.column("text")]
            columns = zip(*found, strict=True) if found else [[]] * len(RESULT)
            kinds = {"bigint": pa.int64(), "boolean": pa.bool_(), "double": pa.float64()}
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, kinds[k]) for c, k in zip(columns, RESULT.values(), strict=True))],
                ["doc_id", *RESULT])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        rows, f"doc_id {key}, " + ", ".join(f"{c} {t}" for c, t in RESULT.items()))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and the compression verdict for every document."""
    return judge(read_table(spark, data_dir, "documents"))
