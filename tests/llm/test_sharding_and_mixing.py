import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from loadcast.llm.mixing import five_two_one, mix_plan, mixed, shared_targets, split_quotas
from loadcast.llm.sharding import contiguous_shards


def test_shards_are_contiguous_gapless_and_even(spark):
    draw = random.Random(2)
    rows = [(i, draw.choice([8, 20, 500]), None) for i in range(3000)] + [(None, 8, None), (5, 8, None)]
    df = spark.createDataFrame(rows, "doc_id bigint, size bigint, slot string").selectExpr("*", "1 as part", "2 as first")
    got = contiguous_shards(df, ["doc_id", "size"], 7).collect()
    assert len(got) == len(rows)
    by_shard = defaultdict(list)
    for r in got:
        by_shard[r["shard"]].append(r)
    sizes = [sum(r["size"] for r in by_shard[s]) for s in range(7)]
    assert max(sizes) - min(sizes) <= 1000
    assert all(sorted(r["slot"] for r in part) == list(range(len(part))) for part in by_shard.values())
    order = [r["doc_id"] or -1 for s in range(7) for r in sorted(by_shard[s], key=lambda r: r["slot"])]
    assert order == sorted(order)
    assert contiguous_shards(df.limit(0), ["doc_id", "size"], 7).count() == 0


def test_targets_share_all_and_respect_limits():
    assert shared_targets([10, 100, 100], [5, 2, 1]) == pytest.approx([30, 120, 60])
    assert shared_targets([0, 5], [5, 2]) == [0, 5]


def test_tree_deals_quotas_exactly():
    quotas = np.array([100, 0, 37, 3])
    dealt = split_quotas(quotas, 6, np.random.default_rng(1))
    assert (dealt.sum(axis=0) == quotas).all()
    assert dealt.sum(axis=1).max() - dealt.sum(axis=1).min() <= 1


def test_mix_comes_near_targets(spark):
    draw = random.Random(4)
    rows = [(i, draw.choice(["a", "a", "a", "b", None, "z"]), "w\n" * draw.randint(0, 40), 1) for i in range(2000)]
    rows += [(5000, "empty", None, 1), (5001, "empty", " \t ", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string, size int")
    planned = mix_plan(docs, five_two_one)
    got = planned.collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in got:
        assert r["size"] == len((r["text"] or "").split()) and len(r["mix_shards"]) <= 3
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * len(r["mix_shards"])
        target[r["source"]] = r["target"]
    assert all(r["source_size"] == sizes[r["source"]] for r in got)
    wanted = shared_targets([sizes[s] for s in ("a", "b", "empty", "z", None)], [5, 2, 1, 5, 2])
    assert [target[s] for s in ("a", "b", "empty", "z", None)] == pytest.approx(wanted)
    assert all(abs(taken[s] - target[s]) <= 20 for s in target)
    assert sorted(map(str, planned.collect())) == sorted(map(str, got))
    assert mixed(planned).count() == sum(len(r["mix_shards"]) for r in got)
    assert mix_plan(docs.limit(0), five_two_one).count() == 0


def test_mix_by_brute_force_over_its_shards(spark):
    """Rows without doc_id, equal rows and a caller's own columns of the operator's names."""
    draw = random.Random(6)
    rows = [(None if i % 3 else i, draw.choice("abc"), f"{i} " * draw.randint(1, 30), i, "mine", 5) for i in range(3000)] + [
        (7, "a", "twice", 1, "mine", 5)] * 2
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string, block int, place string, copy int")
    planned = mix_plan(docs, five_two_one, shards=8).collect()
    assert {r["place"] for r in planned} == {"mine"} and sorted(r["block"] for r in planned) == sorted(r[3] for r in rows)
    taken, shards, blocks = Counter(), Counter(), Counter()
    for r in planned:
        taken[r["source"]] += r["size"] * len(r["mix_shards"])
        for s in r["mix_shards"]:
            shards[s] += 1
            blocks[r["source"], s] += 1
    for r in planned:
        assert abs(taken[r["source"]] - r["target"]) <= 30
    share = sum(shards.values()) / 8
    assert len(shards) == 8 and all(abs(n - share) < 0.15 * share for n in shards.values())
    expected = Counter((r["text"], s) for r in planned for s in r["mix_shards"])
    out = mixed(mix_plan(docs, five_two_one, shards=8))
    assert Counter((r["text"], r["shard"]) for r in out.collect()) == expected
    assert {"place", "copy", "block"} <= set(out.columns)
