import base64
import os
import random
import re
from collections import Counter

import pytest

from loadcast.llm.language_id import document_languages, identify, train
from loadcast.llm.quality import judge


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    inside = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(inside), len(words) < 50 or 100 * len(inside) > 50 * len(words))


def test_counts_equal_plain_ones_and_clean_texts_stay(spark, data_root):
    texts = ["", None, "a b a b a b", "A b c\na b c\r\n\na b c", "é # ü x\x1cy <b>", "x\n" * 200]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    docs = docs.union(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").selectExpr("doc_id + 100", "text"))
    texts = {r[0]: r[1] for r in docs.collect()}
    got = {r["doc_id"]: r for r in judge(docs).collect()}
    assert set(got) == set(texts)
    for key, text in texts.items():
        counts = plain_counts(text)
        assert tuple(got[key][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                           "base_failed")) == counts, key
        assert not (got[key]["kept"] and got[key]["base_failed"])
    good = {r[0] + 100 for r in spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").where("quality = 1").collect()}
    assert all(got[k]["kept"] for k in good if not got[k]["base_failed"])


def test_bands_reject_repetitive_and_random_text(spark):
    draw = random.Random(1)
    noise = " ".join("".join(chr(draw.randint(0x100, 0x7FF)) for _ in range(9)) for _ in range(900))  # made-up noise
    rows = " ".join(f"{i} yes no maybe yes no never" for i in range(900))
    docs = spark.createDataFrame([(1, noise), (2, rows)], "doc_id bigint, text string")
    assert not any(r["kept"] for r in judge(docs).collect())


def test_bands_reject_base64_and_partly_repetitive_texts(spark, data_root):
    real = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").join(
        spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").where("quality = 1"), "doc_id").orderBy("doc_id")
    prose = "\n".join(r["text"] for r in real.collect())
    assert len(prose) > 200_000
    draw = random.Random(3)
    encoded = {n: base64.encodebytes(draw.randbytes(n)).decode() for n in (3000, 6000, 15_000, 24_000, 150_000)}  # made up
    bad = [*encoded.values(), prose[:40_000] + encoded[15_000]]
    for size in (30_000, 100_000):
        for passage in (300, 1000, 2000):
            bad.append(prose[:size * 6 // 10] + prose[-passage:] * (size * 4 // 10 // passage))
    good = [prose[:n] for n in (1000, 5000, 20_000, 60_000, 200_000)]
    docs = spark.createDataFrame(list(enumerate(bad + good)), "doc_id bigint, text string")
    got = {r["doc_id"]: r for r in judge(docs).collect()}
    assert not any(r["base_failed"] for r in got.values())
    assert [got[i]["kept"] for i in range(len(got))] == [False] * len(bad) + [True] * len(good)


def test_held_out_accuracy(spark, data_root):
    found = document_languages(spark, f"{data_root}/sf0.01")
    truth = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang").where("lang is not null")
    rows = found.where("held_out").join(truth, "doc_id").collect()
    assert len(rows) > 100
    assert sum(r["lang_pred"] == r["lang"] for r in rows) >= 0.98 * len(rows)


def test_rejects_what_it_never_saw(spark):
    rows = [("the quick dog runs over the hill " * 3 + str(i), "en") for i in range(60)]
    rows += [("der schnelle Hund läuft über den Berg " * 3 + str(i), "de") for i in range(60)]
    model = train(spark.createDataFrame(rows, "text string, lang string"))
    texts = [None, "", "123 ...", "The dog", "ÜBER DEN BERG", "γρήγορος σκύλος τρέχει", "x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "score int, text string")
    got = {r["text"]: (r["lang_pred"], r["accepted"]) for r in identify(docs, model).collect()}
    assert got[None] == got[""] == got["123 ..."] == ("und", False)
    assert got["The dog"] == ("en", True) and got["ÜBER DEN BERG"] == ("de", True)
    assert got["γρήγορος σκύλος τρέχει"][1] is False
    assert train(spark.createDataFrame([], "text string, lang string")).languages == []


def test_texts_without_letters_are_undetermined_even_if_learned(spark):
    marks = ["😀😀😀 😀😀", "——— “…”", "。、！？「」", "٣٤٥٦ ٧٨٩", "12 € 50"]
    rows = [(f"the quick dog runs over the hill {marks[i % 5]} {i}", "en") for i in range(60)]
    rows += [(f"der schnelle Hund läuft über den Berg {i}", "de") for i in range(60)]
    model = train(spark.createDataFrame(rows, "text string, lang string"))
    docs = spark.createDataFrame([(m,) for m in marks] + [("1 — the dog",)], "text string")
    got = {r["text"]: (r["lang_pred"], r["score"], r["accepted"]) for r in identify(docs, model).collect()}
    assert [got[m] for m in marks] == [("und", 0.0, False)] * len(marks)
    assert got["1 — the dog"][0] == "en"


@pytest.mark.parametrize("tail", [900, 2000, 3900])
def test_encoded_end_of_a_long_text_is_judged(spark, data_root, tail):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    clean = [r["text"] for r in docs.where("length(text) > 5000 and lang = 'en'").orderBy("doc_id").limit(60).collect()]
    encoded = base64.encodebytes(random.Random(1).randbytes(tail * 3 // 4)).decode()  # made up for the test
    rows = [(i, text + end) for i, text in enumerate(clean) for end in ("", "\n" + encoded)]
    kept = [r["kept"] for r in judge(spark.createDataFrame(rows, "doc_id int, text string")).collect()]
    assert sum(kept[::2]) > 45 and not any(kept[1::2])
