"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

from loadcast.llm.spelling import letter_runs, near_words, spelling_variants


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def made_up_words() -> Counter:
    """Words of few syllables, so that many are alike, some very long or with repeated letters."""
    draw = random.Random(5)
    words = Counter()
    for _ in range(600):
        words["".join(draw.choice(["an", "the", "er", "ié", "rr", "on"]) for _ in range(draw.randint(3, 6)))] += 1
    words.update({"aaaaaaa": 40, "aaaaaaaa": 8, "aaaaaaaaa": 2, "x" * 3000: 2, "x" * 2999 + "y": 30, "x" * 3001: 3})
    return words


def test_equals_comparing_all_pairs(spark):
    words = made_up_words()
    rows = spark.createDataFrame([(w,) for w, n in words.items() for _ in range(n)] + [(None,)], "word string")
    known = {w: n for w, n in words.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in known if one_apart(w, v)] for w in known}
    form = {w: min(vs, key=lambda v: (-known[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in form.items() if known[v] >= 3 * known[w]}

    def root(w):
        while w in form:
            w = form[w]
        return w

    expected = {(w, form.get(w), root(w), n, len(near[w]), known.get(form.get(w))) for w, n in known.items()}
    assert {tuple(r) for r in spelling_variants(rows, times=3).collect()} == expected
    assert any(form.get(v) for v in form.values())  # some forms have a form themselves


def test_short_lists_change_the_work_but_not_the_pairs(spark):
    words = spark.createDataFrame(list(made_up_words().items()), "word string, n bigint")
    found = [sorted(near_words(words, n).collect()) for n in (1, 1000)]
    assert found[0] == found[1] and len(found[0]) == len(set(found[0])) > 100


def test_odd_input(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "Ärgerlich ABCDEFGH-abc\nabcdefgh")], "doc_id int, text string")
    runs = letter_runs(docs)
    assert sorted(r.word for r in runs.collect()) == ["abcdefgh", "abcdefgh", "Ärgerlich"]
    assert [tuple(r) for r in spelling_variants(runs).collect()] == [("abcdefgh", None, "abcdefgh", 2, 0, None)]
    assert spelling_variants(runs.limit(0)).collect() == []
