"""Text quality as a generalised additive model with pairwise interactions.

Each text is described by a few measures of its whole content. The model is a sum of lookup tables, one for each
measure and a few for pairs of measures, so scoring finds each measure's bin and adds up. The tables
are learnt by cyclic boosting: round after round, every table in turn gets a small share of the
shallow tree that best explains what the others leave over. Pairs follow when single measures have
settled, and only those that explain most of the rest get a table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.llm.words import LOWER, span_hashes, text_blocks, word_spans
from loadcast.sources.tables import read_table

#: Kinds of bytes whose share in a text is a measure.
KINDS = {"capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "symbols": b"#*$%&|<>=@_~^+\\/{}[]",
         "marks": b"!?", "stops": b".,;:", "blanks": b" \t\n\v\f\r", "other_scripts": bytes(range(128, 256))}
MEASURES = ["length", "word_length", "longest_word", "distinct_words", "commonest_word", "repeated_runs",
            "distinct_lines", "line_length", *KINDS]


def _groups(hashes: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each of n texts: its distinct values, the most frequent one's count, and how many values repeat."""
    distinct, most, again = np.zeros(n), np.zeros(n), np.zeros(n)
    if len(hashes):
        keys = np.sort((owner.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        times = np.diff(np.append(first, len(keys)))
        text = (keys[first] >> np.uint64(40)).astype(np.int64)
        distinct += np.bincount(text, minlength=n)
        np.maximum.at(most, text, times)
        again += np.bincount(text, np.where(times > 1, times, 0), minlength=n)
    return distinct, most, again


def measure(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row of ``MEASURES`` for each whole text; a null text counts as empty, with zeros."""
    rows = [np.zeros((0, len(MEASURES)))]
    for _, data, offsets in text_blocks(texts):
        n, size = len(offsets) - 1, np.diff(offsets)
        starts, ends = word_spans(data > 32, offsets)
        words, owner = span_hashes(LOWER[data], starts, ends), np.searchsorted(offsets, starts, "right") - 1
        n_words, letters = np.bincount(owner, minlength=n), np.bincount(owner, ends - starts, minlength=n)
        longest = np.zeros(n)
        np.maximum.at(longest, owner, ends - starts)
        distinct, most, _ = _groups(words, owner, n)
        runs = words[:-2] * np.uint64(3) + words[1:-1] * np.uint64(5) + words[2:] if len(words) > 2 else words[:0]
        within = owner[2:] == owner[:-2] if len(words) > 2 else np.zeros(0, bool)
        _, _, again = _groups(runs[within] * np.uint64(0x9E3779B97F4A7C15), owner[:len(runs)][within], n)
        line_starts, line_ends = word_spans(data != 10, offsets)
        line_owner = np.searchsorted(offsets, line_starts, "right") - 1
        n_lines = np.bincount(line_owner, minlength=n)
        lines, _, _ = _groups(span_hashes(data, line_starts, line_ends), line_owner, n)

        def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
            return part / np.maximum(whole, 1)

        columns = [np.log1p(size), share(letters, n_words), np.log1p(longest), share(distinct, n_words),
                   share(most, n_words), share(again, n_words), share(lines, n_lines), np.log1p(share(size, n_lines))]
        for kind in KINDS.values():
            among = np.zeros(256, np.int64)
            among[list(kind)] = 1
            upto = np.concatenate([[0], np.cumsum(among[data])])
            columns.append(share(upto[offsets[1:]] - upto[offsets[:-1]], size))
        rows.append(np.stack(columns, axis=1))
    return np.concatenate(rows)


@dataclass
class AdditiveModel:
    """Lookup tables over binned measures; their sum is the log-odds of good quality."""

    edges: list[np.ndarray]
    start: float = 0.0
    single: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, rows[:, j], "right") for j, e in enumerate(self.edges)], axis=1)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability of good quality for each row of measures."""
        at = self.bins(rows)
        total = np.full(len(rows), self.start)
        for j, table in enumerate(self.single):
            total += table[at[:, j]]
        for (i, j), table in self.pairs.items():
            total += table[at[:, i], at[:, j]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _gain(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return slope ** 2 / (weight + 1.0)


def _tree(slope: np.ndarray, weight: np.ndarray, leaves: int = 3) -> np.ndarray:
    """A tree over one measure's bins: the value of each bin, after at most ``leaves - 1`` best cuts."""
    cuts = [0, len(slope)]
    sums = np.concatenate([[0], np.cumsum(slope)]), np.concatenate([[0], np.cumsum(weight)])
    for _ in range(leaves - 1):
        best = (1e-9, None)
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            at = np.arange(a + 1, b)
            if len(at):
                left, right = [s[at] - s[a] for s in sums], [s[b] - s[at] for s in sums]
                gain = _gain(*left) + _gain(*right) - _gain(*(s[b] - s[a] for s in sums))
                best = max(best, (float(gain.max()), int(at[gain.argmax()])), key=lambda x: x[0])
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    values = [(sums[0][b] - sums[0][a]) / (sums[1][b] - sums[1][a] + 1.0) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return np.repeat(values, np.diff(cuts))


def _pair_tree(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best tree that cuts both measures of a pair once: its gain, and the value of each cell."""
    quarters = []
    for grid in (slope, weight):
        upto = grid.cumsum(0).cumsum(1)
        low, left, top = upto[:-1, :-1], upto[:-1, -1:], upto[-1:, :-1]
        quarters.append([low, left - low, top - low, upto[-1, -1] - left - top + low])
    gains = sum(_gain(s, w) for s, w in zip(*quarters, strict=True))
    if not gains.size:
        return 0.0, np.zeros(slope.shape)
    i, j = np.unravel_index(gains.argmax(), gains.shape)
    low, left, top, rest = (s[i, j] / (w[i, j] + 1.0) for s, w in zip(*quarters, strict=True))
    values = np.full(slope.shape, rest)
    values[:i + 1, :j + 1], values[:i + 1, j + 1:], values[i + 1:, :j + 1] = low, left, top
    return float(gains[i, j]), values


def fit(rows: np.ndarray, good: np.ndarray, bins: int = 32, rounds: int = 300, rate: float = 0.1,
        n_pairs: int = 8, patience: int = 30) -> AdditiveModel:
    """Learn from measured texts. Every fifth row is kept aside and tells when to stop.

    Without rows, or with one class only, all texts get the same score.
    """
    edges = [np.unique(np.quantile(rows[:, j], np.arange(1, bins) / bins)) if len(rows) else np.zeros(0)
             for j in range(len(MEASURES))]
    share = (good.sum() + 1) / (len(good) + 2)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges])
    if len(np.unique(good)) < 2:
        return model
    at, aside = model.bins(rows), np.arange(len(rows)) % 5 == 4
    total = np.full(len(rows), model.start)

    def left_over() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return np.where(aside, 0, good - chance), np.where(aside, 0, chance * (1 - chance))

    def grid(i: int, j: int, values: np.ndarray) -> np.ndarray:
        shape = len(edges[i]) + 1, len(edges[j]) + 1
        return np.bincount(at[:, i] * shape[1] + at[:, j], values, minlength=shape[0] * shape[1]).reshape(shape)

    def boost(tables: dict, step) -> None:
        nonlocal total
        best, kept, since = np.inf, None, 0
        for _ in range(rounds):
            for key in tables:
                change = rate * step(key, *left_over())
                tables[key] = tables[key] + change
                total = total + (change[at[:, key]] if isinstance(key, int) else change[at[:, key[0]], at[:, key[1]]])
            loss = np.logaddexp(0, np.where(good == 1, -total, total))[aside].mean() if aside.any() else 0.0
            since += 1
            if loss < best - 1e-6:
                best, kept, since = loss, (dict(tables), total), 0
            if since > patience:
                break
        tables.update(kept[0])
        total = kept[1]

    single = dict(enumerate(model.single))
    boost(single, lambda j, slope, weight: _tree(*(np.bincount(at[:, j], v, minlength=len(edges[j]) + 1)
                                                   for v in (slope, weight))))
    slope, weight = left_over()
    gains = {(i, j): _pair_tree(grid(i, j, slope), grid(i, j, weight))[0]
             for i, j in combinations(range(len(edges)), 2)}
    pairs = {k: np.zeros((len(edges[k[0]]) + 1, len(edges[k[1]]) + 1))
             for k in sorted(gains, key=gains.get, reverse=True)[:n_pairs]}
    boost(pairs, lambda k, slope, weight: _pair_tree(grid(*k, slope), grid(*k, weight))[1])
    model.single, model.pairs = [single[j] for j in range(len(edges))], pairs
    return model


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> AdditiveModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality: 1 good, 0 bad).

    At most ``max_rows`` labels are drawn, by a hash of doc_id, so reruns agree. Their texts are
    measured where they lie; the driver gets one short row of measures for each and fits the model.
    Labels without doc_id or quality are left out. Of rows that share a doc_id one counts.
    """
    known = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality").distinct()
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")  # max_rows short rows

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = measure(batch.column("text"))
            measures = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), len(MEASURES)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), measures],
                                             ["doc_id", "quality", "measures"])

    key = docs.schema["doc_id"].dataType.simpleString()
    found = (texts.select("doc_id", F.col("quality").cast("int").alias("quality"), "text")
             .mapInArrow(rows, f"doc_id {key}, quality int, measures array<double>")
             .groupBy("doc_id", "quality").agg(F.min("measures").alias("measures"))
             .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").toArrow())
    measures = np.array(found.column("measures").to_pylist(), float).reshape(-1, len(MEASURES))
    return fit(measures, found.column("quality").to_numpy())


def score(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """(doc_id, score) of every row of ``docs``: how likely its whole text is good, from 0 to 1.

    A null text is scored as an empty one. Repeated rows get the same score; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(shared.value.scores(measure(batch.column("text"))))], ["doc_id", "score"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(rows, f"doc_id {key}, score double")


def held_out() -> F.Column:
    """Whether a document's label is kept from training: a fifth by a checksum of doc_id, and all without one."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, by a model that never saw the held-out fifth of the labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    scored = score(docs, train(docs, labels.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
