"""Phrases whose words occur together far more often than apart, by corpus counts in sorted streams.

Phrases of one to five words are counted per language and only those that occur often enough are
stored. These counts are then read as two streams: in prefix order a phrase meets its first words
and the phrases that continue it, in suffix order its last words and the phrases that lead up to
it. Sort-merge joins advance such streams in step, so no table of counts is held in memory.

Most phrases of a corpus are rare. A first pass therefore counts hashes of single words and of
pairs, and a bitmap of fixed size marks the frequent ones. The second pass spells out only
phrases of which every pair is marked. The bitmap never hides a frequent phrase; in a corpus
with very many frequent pairs it just lets more rare ones through to be counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadcast.llm.storage import Workspace
from loadcast.llm.words import LOWER, mix, span_hashes, text_blocks, word_spans
from loadcast.sources.tables import read_table

MAX_WORDS = 5
#: Bits of the bitmap of frequent words and pairs (16 MB), and those in one of its stored parts.
MARKS, PART = 1 << 27, 1 << 15
#: Hashes gathered before equal ones are added up.
GATHERED = 1 << 21

_BREAK = np.zeros(256, bool)
_BREAK[list(b".,;:!?\n\v\f\r")] = True
_BLANK = np.zeros(256, bool)
_BLANK[list(b" \t")] = True
_STEP = np.uint64(0xD1342543DE82EF95)


class Block:
    """The words of some texts of one language: their text, hashes and pieces."""

    def __init__(self, lang: str, data: np.ndarray, offsets: np.ndarray):
        data = LOWER[data]
        breaks = _BREAK[data]
        inside = ~(breaks | _BLANK[data])
        self.starts, self.ends = word_spans(inside, offsets)
        self.words = span_hashes(data, self.starts, self.ends)
        self.pieces = np.cumsum(breaks)[self.starts] + np.searchsorted(offsets, self.starts, "right") * len(data)
        self.seed = mix(span_hashes(np.frombuffer(lang.encode() or b"-", np.uint8), np.array([0]),
                                    np.array([len(lang.encode() or b"-")])))[0]
        # One blank follows each word, so that a phrase is a slice of the text.
        behind = np.zeros(len(data), bool)
        behind[self.ends[self.ends < len(data)]] = True
        kept = inside | behind
        self.text = np.where(inside, data, 32).astype(np.uint8)[kept]
        place = np.cumsum(kept) - kept
        self.starts, self.ends = place[self.starts], place[self.ends - 1] + 1

    def phrases(self, size: int) -> np.ndarray:
        """Hashes of all runs of ``size`` words; those across pieces mean nothing."""
        n = max(0, len(self.words) - size + 1)
        runs = np.full(n, self.seed + np.uint64(size))
        for k in range(size):
            runs = runs * _STEP + self.words[k:k + n]
        return mix(runs)

    def pairs(self) -> np.ndarray:
        """Whether each word and the next stand in one piece."""
        return self.pieces[1:] == self.pieces[:-1]

    def spell(self, first: np.ndarray, size: int) -> pa.Array:
        """The texts of the phrases of ``size`` words that begin with the given ones."""
        starts, ends = self.starts[first], self.ends[first + size - 1]
        lengths = ends - starts
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
        return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int64)),
                                                pa.py_buffer(self.text[at]))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Block]]:
    for batch in batches:
        for lang in pc.unique(batch.column("lang")).to_pylist():
            texts = batch.column("text").filter(pc.equal(batch.column("lang"), lang))
            for _, data, offsets in text_blocks(texts):
                yield lang, Block(lang, data, offsets)


def _count_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    gathered, size = [], 0

    def added_up() -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(gathered or [np.zeros(0, np.uint64)]), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["phrase", "n"])

    for _, block in _blocks(batches):
        new = [block.phrases(1), block.phrases(2)[block.pairs()]]
        gathered += new
        size += sum(map(len, new))
        if size > GATHERED:
            yield added_up()
            gathered, size = [], 0
    yield added_up()


def _frequent(texts: DataFrame, least_count: int) -> np.ndarray:
    """A bitmap that marks the hash of every word and pair with ``least_count`` occurrences."""
    mark = F.expr(f"phrase & {MARKS - 1}L")
    parts = (texts.mapInArrow(_count_hashes, "phrase bigint, n bigint").groupBy("phrase").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= least_count).select(F.shiftright(mark, 15).alias("part"), (mark % PART).alias("mark"))
             .groupBy("part").agg(F.bitmap_construct_agg("mark").alias("marks")).toArrow())
    bits = np.zeros((MARKS // PART, PART // 8), np.uint8)
    for part, marks in zip(parts.column("part").to_pylist(), parts.column("marks").to_pylist(), strict=True):
        bits[part] = np.frombuffer(marks, np.uint8)
    return bits.reshape(-1)


def phrase_counts(docs: DataFrame, least_count: int = 100) -> DataFrame:
    """(lang, phrase, size, n) of all phrases with ``least_count`` occurrences, and each language's words.

    The number of all words of a language stands in a row with size 0 and an empty phrase.
    """
    texts = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang")).where("text is not null")
    shared = docs.sparkSession.sparkContext.broadcast(_frequent(texts, least_count))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = shared.value

        def marked(phrases: np.ndarray) -> np.ndarray:
            at = (phrases & np.uint64(MARKS - 1)).astype(np.int64)
            return (marks[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)

        def rows(lang: str, phrases: pa.Array, size: int, n: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(n), pa.string()), phrases.cast(pa.string()),
                 pa.array(np.full(len(n), size, np.int32)), pa.array(n.astype(np.int64))], ["lang", "phrase", "size", "n"])

        for lang, block in _blocks(batches):
            yield rows(lang, pa.array([""]), 0, np.array([len(block.words)]))
            good, pair = marked(block.phrases(1)), block.pairs() & marked(block.phrases(2))
            for size in range(1, MAX_WORDS + 1):
                if size > 1:
                    good = good[:-1] & pair[size - 2:] if size > 2 else pair
                at = np.flatnonzero(good)
                if not len(at):
                    break
                _, first, n = np.unique(block.phrases(size)[at], return_index=True, return_counts=True)
                yield rows(lang, block.spell(at[first], size), size, n)

    return (texts.mapInArrow(spell, "lang string, phrase string, size int, n bigint")
            .groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= least_count) | (F.col("size") == 0)))


def collocations(docs: DataFrame, least_count: int = 100, top: int = 2000, covered: int = 100) -> DataFrame:
    """The ``top`` phrases of each language by how far their parts attract each other.

    ``docs`` has text and lang; a null lang counts as ``und``, a null text as empty. Texts are
    lower-cased (A-Z), split into pieces at punctuation and line ends, and those into words at
    spaces and tabs. A phrase has two to five words of one piece and ``least_count`` occurrences (a).
    Cut in two parts with l and r occurrences among the n words of the language it scores
    floor(1000 * a * n / (l * r)), and its weakest cut counts. A phrase is left out if some longer
    one that holds it has at least ``covered`` percent of its occurrences.

    Returns (lang, rank, phrase, a, l, r, n, score). Ties go to more occurrences, then to byte order.
    """
    work = Workspace(docs.sparkSession, "phrases")
    stored = work.keep(phrase_counts(docs, least_count))
    counts, phrases = stored.where("size > 0"), stored.where("size > 1")
    words = stored.where("size = 0").select("lang", F.col("n").alias("total"))
    # A phrase with one more word has at least as many occurrences as any still longer one around it.
    longer = phrases.where("size > 2")
    whole = phrases.alias("p")
    for fewer in ("size - 1", "1 - size"):
        around = longer.selectExpr("lang", f"substring_index(phrase, ' ', {fewer}) as part", "n").hint("merge").alias("around")
        whole = whole.join(around, F.expr(f"p.lang = around.lang and p.phrase = around.part "
                                          f"and 100 * around.n >= {covered} * p.n"), "left_anti").alias("p")
    cuts = whole.selectExpr("lang", "phrase", "n as a", "size", "explode(sequence(1, size - 1)) as cut").selectExpr(
        "lang", "phrase", "a", "cut", "substring_index(phrase, ' ', cut) as left",
        "substring_index(phrase, ' ', cut - size) as right")
    for part, name in (("left", "l"), ("right", "r")):
        side = counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name))
        cuts = cuts.join(side.hint("merge"), ["lang", part])
    exact = "cast({} as decimal(18, 0))"
    score = F.expr(f"1000 * {exact.format('a')} * {exact.format('total')} div ({exact.format('l')} * {exact.format('r')})")
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r", F.col("total").alias("n"))).alias("w")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (cuts.join(words, "lang").groupBy("lang", "phrase", "a").agg(weakest)
            .select("lang", "phrase", "a", "w.l", "w.r", "w.n", "w.score")
            .withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language of all documents."""
    return collocations(read_table(spark, data_dir, "documents"))
