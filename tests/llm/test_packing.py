import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from loadcast.llm.encoding import tokenizer_file
from loadcast.llm.packing import pack_documents, pack_pieces, packed_sequences, plan_slots, token_pieces
from loadcast.llm.storage import Workspace


def best_fit_decreasing(lengths, capacity):
    """How many sequences a piece-by-piece packing opens."""
    room = []
    for n in sorted(lengths, reverse=True):
        fits = [r for r in room if r >= n]
        if fits:
            room.remove(min(fits))
            room.append(min(fits) - n)
        else:
            room.append(capacity - n)
    return len(room)


@pytest.mark.parametrize("seed", range(30))
def test_plan_fills_like_piecewise_best_fit(seed):
    draw = random.Random(seed)
    capacity = draw.choice([10, 64, 100])
    lengths = [draw.randint(1, draw.choice([3, capacity])) for _ in range(draw.randint(1, 300))]
    runs = plan_slots(Counter(lengths), capacity)
    spans, ranks = defaultdict(list), defaultdict(list)
    for length, rank, n, sequence, offset in runs:
        for i in range(n):
            spans[sequence + i].append((offset, offset + length))
            ranks[length].append(rank + i)
    assert {k: len(v) for k, v in ranks.items()} == Counter(lengths)
    assert all(sorted(v) == list(range(len(v))) for v in ranks.values())
    for taken in spans.values():
        taken.sort()
        assert taken[0][0] == 0 and taken[-1][1] <= capacity
        assert all(a[1] == b[0] for a, b in zip(taken, taken[1:]))
    assert len(spans) <= best_fit_decreasing(lengths, capacity)


def test_documents_come_back_whole_from_their_sequences(spark):
    texts = ["", None, "a b", "word " * 50, "same", "same", "Ünïcode <|endoftext|> it's", "x" * 3000, " \n\t "]
    docs = spark.createDataFrame([(i % 7, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, ids string")
    path = tokenizer_file("word_bpe_49k.json")
    packed = Workspace(spark, "test").keep(pack_documents(docs, path, 1, 16))
    rows = packed.collect()
    encode = Tokenizer.from_file(path).encode
    wanted = sorted((i % 7, encode(t or "", add_special_tokens=False).ids + [1]) for i, t in enumerate(texts))
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["piece"]):
        assert r["start"] == len(found[r["doc_id"], r["copy"]])
        found[r["doc_id"], r["copy"]] += np.frombuffer(r["ids"], "<u4").tolist()
    assert sorted((k[0], v) for k, v in found.items()) == wanted
    sequences = {r["sequence_id"]: r for r in packed_sequences(packed).collect()}
    for r in rows:
        whole = sequences[r["sequence_id"]]
        assert whole["length"] <= 16
        assert whole["ids"][4 * r["offset"]:4 * (r["offset"] + r["length"])] == r["ids"]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    pieces = Workspace(spark, "test").keep(token_pieces(docs, tokenizer_file("word_bpe_49k.json"), 1, 16))
    packed = pack_pieces(pieces, 16)
    assert packed.count() == 0 and packed.columns[-2:] == ["sequence_id", "offset"]
