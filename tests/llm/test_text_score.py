"""The additive quality model: its measures by hand, held-out accuracy, and odd rows."""

import os

import numpy as np
import pyarrow as pa
import pytest

from loadcast.llm import text_score as T


def test_measures_of_whole_texts():
    texts = ["The cat. the cat\nthe cat\n", None, "", "A!!", "x" * 3_000_000]
    rows = dict(zip(T.MEASURES, T.measure(pa.array(texts)).T, strict=True))
    assert rows["distinct_words"][0] == pytest.approx(3 / 6)  # the, cat. and cat
    assert rows["commonest_word"][0] == pytest.approx(3 / 6)
    assert rows["distinct_lines"][0] == 1.0
    assert rows["capitals"].tolist() == pytest.approx([1 / 25, 0, 0, 1 / 3, 0])
    assert rows["marks"][3] == pytest.approx(2 / 3)
    assert rows["length"].tolist() == pytest.approx(np.log1p([25, 0, 0, 3, 3_000_000]))
    assert (T.measure(pa.array(texts))[3] == T.measure(pa.array([texts[3]]))[0]).all()


def test_learns_an_interaction():
    """Made-up measures: good when exactly one of two is high, which no single one tells."""
    rows = np.random.default_rng(1).random((4000, len(T.MEASURES)))
    good = ((rows[:, 2] > 0.5) != (rows[:, 5] > 0.5)).astype(int)
    model = T.fit(rows[:3000], good[:3000])
    assert ((model.scores(rows[3000:]) > 0.5) == good[3000:]).mean() > 0.95
    assert (2, 5) in model.pairs


def test_held_out_documents_are_told_apart(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    found = T.document_scores(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where(
        "held_out and quality is not null").toPandas()
    assert (found.predicted == found.quality).mean() > 0.97
    assert found.score.between(0, 1).all()


def test_odd_labels(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (None, "b")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, None), (None, 0)], "doc_id bigint, quality int")
    for known in (labels, labels.limit(0)):
        scores = {r.score for r in T.score(docs, T.train(docs, known)).collect()}
        assert len(scores) == 1 and 0 < scores.pop() < 1
    assert T.score(docs.limit(0), T.train(docs, labels)).collect() == []
