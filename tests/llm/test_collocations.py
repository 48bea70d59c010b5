"""Phrase counts and scores against counting every phrase in Python."""

import random
import re
from collections import Counter, defaultdict

import pytest

from loadcast.llm.collocations import collocations


def expected_rows(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\v\f\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            for size in range(1, 6):
                for i in range(len(words) - size + 1):
                    counts[lang][tuple(words[i:i + size])] += 1
    found = []
    for lang, n in counts.items():
        phrases = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        inner = {p[i:i + k] for p, a in phrases.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                 if a >= n[p[i:i + k]]}
        ranked = []
        for p, a in phrases.items():
            if p not in inner:
                score, k = min((1000 * a * total[lang] // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        found += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -score)
                  for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top])]
    return sorted(found)


@pytest.mark.parametrize("top", [7, 2000])
def test_equals_counting_in_python(spark, top):
    draw = random.Random(3)
    words = ["New", "york", "É", "the", "of", "a", "city\t", "new", "-", "x\x00"]
    rows = [(draw.choice(["en", "de", None]), " ".join(draw.choice(words) + draw.choice(["", "", "", ".", "\r\n", "  "])
                                                       for _ in range(draw.randint(0, 60)))) for _ in range(80)]
    rows += [("en", None), ("en", ""), ("fr", "only two words of it")] + [("en", "a whole text of copies that repeats")] * 9
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    assert sorted(tuple(r) for r in collocations(docs, least_count=5, top=top).collect()) == expected_rows(rows, 5, top)


def test_nothing_to_count(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
