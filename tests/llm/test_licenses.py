import re
from itertools import product

from loadcast.llm.licenses import BASE_PHRASES, rules, scan


def plain_base(text):
    """Base columns worked out word by word."""
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    found = [(i, label) for phrase, label in BASE_PHRASES.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in found]
    return (len(words), len(found), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in found})))


def test_base_columns_equal_plain_search(spark, data_root):
    texts = ["", None, "MIT License", "mit-license, MIT\nLICENSE mit license", "emit license", "mit licenses", "MİT License",
             "x " * 3000 + "general public license" + " apache license" * 500, "é mit license ü apache  (license)",
             "mit license#mit license", "1#mit 2#license"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    real = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").selectExpr("doc_id + 100 as doc_id", "text")
    docs = docs.union(real)
    wanted = {r["doc_id"]: plain_base(r["text"]) for r in docs.collect()}
    got = {r["doc_id"]: tuple(r)[1:6] for r in scan(docs).collect()}
    assert got == wanted


def test_stronger_and_longer_detections_suppress_those_inside(spark):
    texts = {
        "Licensed under the GNU General Public License, version 3.": "gpl,gpl-3.0",
        "SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause",
        "Licensed under CC BY-NC 4.0.": "cc-by-nc",
        "Mozilla Public License, v2.0 and the ISC license": "isc,mpl-2.0",
        "Copyright 2020 Some Made-up Firm. All rights reserved.": "proprietary",
        "We went to the beach and had no license to fish.": "",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r["doc_id"]: (r["labels"], r["score"]) for r in scan(docs).collect()}
    assert [got[i][0] for i in range(len(texts))] == list(texts.values())
    assert all(0 <= s <= 1 and (s > 0) == bool(labels) for labels, s in got.values())


def shortest_matches(pattern):
    """A pattern's matches without optional parts, one for each choice of alternatives."""
    pattern = re.sub(r"\[(.)[^]]*\]", r"\1", pattern).replace("@", "x")
    while (less := re.sub(r"\([^()]*\)\?", "", pattern)) != pattern:
        pattern = less
    pattern = re.sub(r"\(([^()]*)\)\{1,\d+\}", r"\1", pattern)
    parts = [part.split("|") for part in re.split(r"[()]", pattern)]
    return ["".join(choice) for choice in product(*parts)]


def test_every_rule_finds_its_match_alone(spark):
    cases = [(label, match + " apache" * (keyword == "apache" and keyword not in match))
             for _, _, label, keyword, pattern in rules() for match in shortest_matches(pattern)]
    cases += [("cc-by-sa", "Available under CC BY-SA 4.0"), ("mit", "released\nunder MIT"), ("cc0-1.0", "CC0 1.0"),
              ("apache-2.0", "distributed under Apache 2.0"), ("python-2.0", "PSF License")]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(cases)], "doc_id bigint, text string")
    got = {r["doc_id"]: r["labels"].split(",") for r in scan(docs).collect()}
    assert [case for i, case in enumerate(cases) if case[0] not in got[i]] == []


def test_rules_are_many_and_distinct():
    assert len({r[4] for r in rules()}) >= 200
