import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from loadcast.llm.encoding import TextEncoder, tokenizer_file
from loadcast.llm.token_files import read_tokens, token_checksums, write_tokens

PARTS = ["a", "The", "it's", "don't", " ", "  ", "\n", "\r\n", "\t", ".", ",", "!?", "é", "Ü", " ", "　", "日本", "12",
         "<|endoftext|>", "\x1c", "́", "|", ")", "Σ", " ", "\x85", "ß"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_same_ids_as_whole_texts(name):
    draw = random.Random(1)
    texts = ["", None, " "] + ["".join(draw.choices(PARTS, k=draw.randint(1, 30))) for _ in range(3000)]  # made up for the test
    encoder, plain = TextEncoder(tokenizer_file(name), 7), Tokenizer.from_file(tokenizer_file(name))
    got = []
    for _, ids, offsets in encoder.encode(pa.array(texts)):
        got += [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])]
    assert got == [plain.encode(t or "", add_special_tokens=False).ids + [7] for t in texts]


def test_files_hold_all_ids_in_order(spark, scratch):
    path = tokenizer_file("byte_bpe_50k.json")
    texts = {9: "Some words.", 3: "", 5: None, 1: "x " * 4000, 7: "Some words.", None: "no id"}
    docs = spark.createDataFrame([(k, v, 0) for k, v in texts.items()], "doc_id bigint, text string, part int")
    write_tokens(docs, f"{scratch}/tokens", path, 2)
    plain = Tokenizer.from_file(path)
    start, wanted = 0, []
    for key in sorted(texts, key=lambda k: (k is not None, k)):
        ids = plain.encode(texts[key] or "", add_special_tokens=False).ids + [2]
        wanted.append((key, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    got = [tuple(r) for r in token_checksums(read_tokens(spark, f"{scratch}/tokens")).collect()]
    assert sorted(got, key=str) == sorted(wanted, key=str)
    some = read_tokens(spark, f"{scratch}/tokens", first_doc=5, last_doc=7).collect()
    assert {(r["doc_id"], r["start"]) for r in some} == {w[:2] for w in wanted if w[0] in (5, 7)}
    write_tokens(docs.limit(0), f"{scratch}/none", path, 2)
    assert read_tokens(spark, f"{scratch}/none").count() == 0
