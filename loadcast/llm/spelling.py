"""Groups of spelling variants: words one edit apart, tied to their commonest form.

Near words are found with an index of variable-length grams. A gram dictionary keeps the
grams that many words hold; it is pruned by frequency, as only those grams are ever made longer.
Each place of a word then has one gram, the shortest there that few words hold, so its list of
words is short. One edit leaves every gram that doesn't touch it. If it falls behind a word's
leading gram, the near word stands in that gram's list. If not, the edit is at one of the few
places inside the gram, and the near word shares all before that place and the gram right behind
it, so the two lists are merged by joining on both. Pairs found so are verified letter by letter.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.llm.storage import Workspace
from loadcast.llm.words import mix

#: Lengths of grams, with a mark for the beginning and the end of a word.
LENGTHS = (3, 5, 7, 9)
#: Places of a word that a leading gram can cover, and letters that grams at these places reach.
PLACES = LENGTHS[-1] + 1
REACH = PLACES + LENGTHS[-1]
BEGIN, END = "\x01", "\x02"
RUN = r"[A-Za-zÀ-ÿ]"


def letter_runs(docs: DataFrame, least_length: int = 7) -> DataFrame:
    """(doc_id, word) of every run of Latin letters with ``least_length`` or more, A-Z in lower case."""
    runs = F.regexp_extract_all("text", F.lit(f"{RUN}{{{least_length},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).select(
        "doc_id", F.translate("word", string.ascii_uppercase, string.ascii_lowercase).alias("word"))


def _codes(words: list[str]) -> np.ndarray:
    """A row of code points for each word, from its beginning mark on; 0 behind its end mark."""
    marked = np.array([BEGIN + w[:REACH] + END for w in words], f"<U{REACH + 2}")
    return marked.view(np.uint32).reshape(len(words), REACH + 2)[:, :REACH]


def _hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """The hash of the gram of one length at each of the first places of each word."""
    h = np.full((len(codes), PLACES), length, np.uint64)
    for k in range(length):
        h = h * np.uint64(0xD1342543DE82EF95) + codes[:, k:k + PLACES]
    return mix(h)


def _holds(dictionary: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Whether each gram is in the sorted dictionary."""
    if not len(dictionary):
        return np.zeros(grams.shape, bool)
    at = np.minimum(np.searchsorted(dictionary, grams), len(dictionary) - 1)
    return dictionary[at] == grams


def place_grams(codes: np.ndarray, dictionary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and length of each place's gram: the shortest that isn't in the dictionary, or the longest."""
    grams, lengths = _hashes(codes, LENGTHS[0]), np.full((len(codes), PLACES), LENGTHS[0])
    for length in LENGTHS[1:]:
        longer = _holds(dictionary, grams) & (lengths == LENGTHS[LENGTHS.index(length) - 1])
        if not longer.any():
            break
        grams, lengths = np.where(longer, _hashes(codes, length), grams), np.where(longer, length, lengths)
    return grams, lengths


def gram_dictionary(words: DataFrame, short_list: int = 40, max_grams: int = 500_000) -> np.ndarray:
    """Sorted hashes of the grams that more than ``short_list`` words hold.

    A gram is counted only where the next shorter one at its place is in the dictionary. It holds
    at most ``max_grams`` grams of a length, the commonest; other lists then just get longer.
    """
    context, dictionary = words.sparkSession.sparkContext, np.zeros(0, np.uint64)
    for length in LENGTHS[:-1]:
        shared = context.broadcast(dictionary)

        def count(batches: Iterator[pa.RecordBatch], length: int = length, shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                codes = _codes(batch.column("word").to_pylist())
                grams = _hashes(codes, length)
                if length > LENGTHS[0]:
                    shorter = _hashes(codes, LENGTHS[LENGTHS.index(length) - 1])
                    grams = grams[_holds(shared.value, shorter)]
                found, n = np.unique(grams, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["gram", "n"])

        common = (words.select("word").mapInArrow(count, "gram bigint, n bigint").groupBy("gram")
                  .agg(F.sum("n").alias("n")).where(F.col("n") > short_list)
                  .orderBy(F.desc("n"), "gram").limit(max_grams).select("gram").toArrow())
        found = common.column("gram").to_numpy().view(np.uint64)
        dictionary = np.sort(np.concatenate([dictionary, found]))
        if not len(found):
            break
    return dictionary


LEADING, CHANGED, LACKING = 0, 1, 2


def _entries(words: DataFrame, dictionary: np.ndarray) -> DataFrame:
    """The lists each word stands in: (list, kind, place, word, n).

    A LEADING entry has the word's leading gram. For each place inside it, a CHANGED entry has
    what an edit of the letter there leaves, and a LACKING one what a letter added there leaves.
    """
    shared = words.sparkSession.sparkContext.broadcast(dictionary)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("word")
            codes = _codes(column.to_pylist())
            size = pa.compute.utf8_length(column).to_numpy()
            grams, lengths = place_grams(codes, shared.value)
            inside = lengths[:, 0] - 1  # places that the leading gram covers
            found = [(grams[:, 0], np.arange(len(size)), LEADING, -1)]
            before = np.full(len(size), 1, np.uint64)
            for place in range(LENGTHS[-1] - 1):
                for kind, behind in ((CHANGED, place + 1), (LACKING, place)):
                    rows = np.flatnonzero((place < inside) & (behind <= size))
                    rest = (size[rows] - behind).astype(np.uint64)
                    found.append((mix(before[rows] + mix(rest)) ^ grams[rows, behind + 1], rows, kind, place))
                before = mix(before * np.uint64(0xD1342543DE82EF95) + codes[:, place + 1])
            rows = np.concatenate([r for _, r, _, _ in found])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([k for k, _, _, _ in found]).view(np.int64)),
                 pa.array(np.concatenate([np.full(len(r), kind, np.int8) for _, r, kind, _ in found])),
                 pa.array(np.concatenate([np.full(len(r), place, np.int32) for _, r, _, place in found])),
                 column.take(pa.array(rows)), batch.column("n").take(pa.array(rows))],
                ["list", "kind", "place", "word", "n"])

    return words.select("word", "n").mapInArrow(spread, "list bigint, kind tinyint, place int, word string, n bigint")


def near_words(words: DataFrame, short_list: int = 40) -> DataFrame:
    """(word, n, near, near_n) of all pairs one inserted, deleted or replaced letter apart, both ways.

    ``words`` has distinct words and how often each occurs (n).
    """
    entries = _entries(words, gram_dictionary(words, short_list))
    one, other = entries.where(F.col("kind") != LACKING).alias("one"), entries.alias("other")
    letter = "substring({}.word, one.place + 1, 1)"
    pairs = one.join(other, F.expr(f"""
        one.list = other.list and one.place = other.place and (one.kind = other.kind or other.kind = {LACKING})
        and (one.word < other.word or other.kind = {LACKING})
        and (one.place < 0 or {letter.format("one")} <> {letter.format("other")})
        and levenshtein(one.word, other.word, 1) = 1"""))
    a, b = F.struct("one.word", "one.n"), F.struct("other.word", "other.n")
    both = F.array(F.struct(a.alias("a"), b.alias("b")), F.struct(b.alias("a"), a.alias("b")))
    return pairs.select(F.explode(both).alias("pair")).select(
        "pair.a.word", "pair.a.n", F.col("pair.b.word").alias("near"), F.col("pair.b.n").alias("near_n"))


def spelling_variants(words: DataFrame, least_length: int = 7, least_count: int = 2, times: int = 10) -> DataFrame:
    """Tie each word of a corpus to the form it is most likely a variant of.

    ``words`` has one row for each occurrence of a word; other columns are ignored, and so are
    nulls. Only words with ``least_length`` characters and ``least_count`` occurrences count.
    Returns (word, form, root, n, n_near, form_n), a row for each: n occurrences, n_near words
    one character apart, the commonest of these (of several the first in code-point order) as
    form if it occurs at least ``times`` as often as the word, else null, and as root the word
    that following forms ends at. Counts rise along forms, so that takes few steps.
    """
    work = Workspace(words.sparkSession, "spelling")
    counted = work.keep(words.where(F.char_length("word") >= least_length).groupBy("word")
                        .agg(F.count("*").alias("n")).where(F.col("n") >= least_count))
    best = near_words(counted).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    form = F.when(-F.col("best.rank") >= times * F.col("n"), F.col("best"))
    tied = work.keep(counted.join(best, "word", "left").select(
        "word", form["near"].alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        (-form["rank"]).alias("form_n")))
    most = tied.agg(F.max("n")).first()[0] or 1
    steps = math.floor(math.log(most, times)) if times > 1 else most
    roots = tied.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(max(0, math.ceil(math.log2(max(1, steps))))):  # each step doubles how far a root reaches
        further = roots.toDF("root", "next")
        roots = work.keep(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return tied.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
