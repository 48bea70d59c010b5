"""Language identification with averaged hashed subword embeddings and a linear softmax.

A text is the average of the embeddings of its letter sequences of three and four bytes, hashed
into a fixed number of buckets. Embeddings and softmax are trained together by stochastic
gradient descent in numpy on a bounded sample of labelled documents. A fifth of the sample is
kept aside to calibrate the probabilities and the score below which a prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.llm.memory import free_unused
from loadcast.llm.words import text_blocks
from loadcast.sources.tables import read_table

BUCKETS = 1 << 15
UNDETERMINED = "und"

#: Letters and all non-ASCII bytes, lower-cased; everything else separates words.
_LETTER = np.full(256, 32, np.uint8)
_LETTER[97:123] = _LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


@dataclass
class LanguageModel:
    """What each bucket adds to each language's logit, and how to read the result."""

    languages: list[str]
    weights: np.ndarray
    sharpness: float = 1.0
    least_score: float = 0.0

    def logits(self, buckets: np.ndarray) -> np.ndarray:
        if not len(buckets):
            return np.zeros(len(self.languages))
        if 4 * len(buckets) < BUCKETS:
            return self.weights[buckets].mean(axis=0)
        return np.bincount(buckets, minlength=BUCKETS) @ self.weights / len(buckets)

    def scores(self, logits: np.ndarray) -> np.ndarray:
        spread = np.exp(self.sharpness * (logits - logits.max(axis=-1, keepdims=True)))
        return spread / spread.sum(axis=-1, keepdims=True)


def subword_buckets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The hashed subwords of each whole text, in order; none for a null text."""
    for _, data, offsets in text_blocks(texts):
        letters = _LETTER[data]
        if len(data) > 1:  # capital letters of Latin-1, such as É
            capital = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
            letters[1:][capital] += 32
        wide = letters.astype(np.uint32)
        inner = letters != 32
        found = []
        for n in (3, 4):
            size = max(0, len(data) - n + 1)
            code = np.full(size, n, np.uint32)
            valid = np.ones(size, bool)
            for k in range(n):
                code = code * np.uint32(0x01000193) ^ wide[k:k + size]
                if 0 < k < n - 1:
                    valid &= inner[k:k + size]
            found.append(((code * np.uint32(0x9E3779B1)) >> np.uint32(17), valid, n))
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            yield np.concatenate([c[a:max(a, b - n + 1)][v[a:max(a, b - n + 1)]] for c, v, n in found])


def _fit(rows: list[tuple[int, np.ndarray, np.ndarray]], classes: int, dimensions: int, epochs: int,
         rate: float) -> np.ndarray:
    """Descend on one document at a time, with steps scaled by each weight's past gradients.

    There is no bias term, so a text of unknown subwords gets every language about equally.
    """
    draw = np.random.default_rng(1)
    embedding = draw.normal(0, 0.1 / dimensions, (BUCKETS, dimensions))
    output = np.zeros((dimensions, classes))
    past_embedding, past_output = np.full(BUCKETS, 1e-8), np.full(output.shape, 1e-8)
    for _ in range(epochs):
        for i in draw.permutation(len(rows)):
            label, buckets, share = rows[i]
            mean = share @ embedding[buckets]
            logits = mean @ output
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[label] -= 1
            to_mean, to_output = output @ error, np.outer(mean, error)
            past_embedding[buckets] += share ** 2 * (to_mean @ to_mean)
            embedding[buckets] -= rate * (share / np.sqrt(past_embedding[buckets]))[:, None] * to_mean
            past_output += to_output ** 2
            output -= rate * to_output / np.sqrt(past_output)
    return embedding @ output


def _learn(names: list[str], features: list[np.ndarray], dimensions: int, epochs: int, rate: float) -> LanguageModel:
    """Fit and calibrate a model on the subwords of labelled texts."""
    languages = sorted(set(names))
    rows = []
    for name, found in zip(names, features, strict=True):
        if len(found):
            buckets, n = np.unique(found, return_counts=True)
            rows.append((languages.index(name), buckets, n / n.sum()))
    aside = rows[::5] if len(rows) >= 50 else rows
    weights = _fit([r for i, r in enumerate(rows) if i % 5 or len(rows) < 50], len(languages), dimensions, epochs,
                   rate)
    model = LanguageModel(languages, weights.astype(np.float32))
    if not rows:
        return model
    logits = np.array([share @ weights[buckets] for _, buckets, share in aside])
    labels = np.array([r[0] for r in aside])

    def loss(sharpness: float) -> float:
        model.sharpness = sharpness
        return -np.log(np.maximum(model.scores(logits)[np.arange(len(labels)), labels], 1e-12)).mean()

    model.sharpness = min(np.geomspace(0.05, 1, 31), key=loss)
    scores = model.scores(logits)
    right = scores.max(axis=1)[scores.argmax(axis=1) == labels]
    undecided = (1 + 1 / len(languages)) / 2  # halfway between a blind guess and certainty
    model.least_score = min(undecided, float(np.quantile(right, 0.001))) if len(right) else 0.0
    return model


def train(labelled: DataFrame, max_rows: int = 6000, dimensions: int = 16, epochs: int = 3,
          rate: float = 0.1) -> LanguageModel:
    """Learn the languages of ``labelled``, which has text and lang.

    At most ``max_rows`` documents are drawn, by a hash of their text, so reruns agree. One task
    fits the model on this bounded sample, and only the model reaches the driver. Rows without
    text or lang are left out. Without any labelled row the model knows no language and finds
    every text undetermined.
    """
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, features = [], []
        for batch in batches:
            names += batch.column("lang").to_pylist()
            features += [f.astype(np.uint16) for f in subword_buckets(batch.column("text"))]
        if names:
            model = _learn(names, features, dimensions, epochs, rate)
            yield pa.RecordBatch.from_pydict({
                "languages": [model.languages], "weights": [model.weights.tobytes()],
                "sharpness": [float(model.sharpness)], "least_score": [model.least_score]})

    share = 2 * max_rows / max(1, labelled.where("lang is not null").count())
    drawn = F.pmod(F.xxhash64("lang", "text"), F.lit(1_000_000)) < min(1.0, share) * 1_000_000
    sample = (labelled.where("text is not null and lang is not null").where(drawn).select("text", "lang")
              .orderBy(F.xxhash64("text", "lang"), "lang", F.length("text")).limit(max_rows).coalesce(1))
    found = sample.mapInArrow(
        fit, "languages array<string>, weights binary, sharpness double, least_score double").collect()
    if not found:
        return LanguageModel([], np.zeros((BUCKETS, 0)))
    languages, weights, sharpness, least_score = found[0]
    return LanguageModel(languages, np.frombuffer(weights, np.float32).reshape(BUCKETS, -1), sharpness, least_score)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred, score (0 to 1) and accepted to ``docs``, judged by the whole text alone.

    A text that is null or has no letter is undetermined, with score 0, and never accepted. One
    with letters gets the likeliest language; it is accepted unless its score is below the
    model's calibrated least. Existing columns with these names are replaced.
    """
    docs = docs.drop("lang_pred", "score", "accepted")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def predict(texts):
        import pandas as pd

        model = shared.value
        column = pa.array(texts, pa.large_string(), from_pandas=True)
        out = []
        for text, buckets in zip(texts, subword_buckets(column), strict=True):
            if not model.languages or text is None or not any(map(str.isalpha, text)):
                out.append((UNDETERMINED, 0.0, False))
                continue
            scores = model.scores(model.logits(buckets))
            best = int(scores.argmax())
            out.append((model.languages[best], float(scores[best]), bool(scores[best] >= model.least_score)))
        del column
        free_unused()
        return pd.DataFrame(out, columns=["lang_pred", "score", "accepted"])

    return docs.withColumn("_found", predict("text")).select(*docs.columns, "_found.*")


def held_out() -> F.Column:
    """Whether a document is kept from training: a quarter by a checksum of doc_id, and all without one."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(True))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, by a model that never saw the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    model = train(docs.where(~held_out()))
    return identify(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")
