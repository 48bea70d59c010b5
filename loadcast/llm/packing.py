"""Best-fit packing of documents into training sequences, planned on lengths alone.

Documents are tokenized and cut into pieces no longer than a sequence. The plan is a best-fit
decreasing packing of the histogram of piece lengths, which has one entry per length however
many pieces there are. It assigns runs of equal pieces to runs of equal slots; each piece then
takes the slot planned for its rank among pieces of its length.
"""

from __future__ import annotations

import bisect
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadcast.llm.encoding import tokenizer_file, worker_encoder
from loadcast.llm.memory import frees_memory
from loadcast.llm.storage import Workspace
from loadcast.sources.tables import read_table

#: Pieces of one length that are ranked in one task.
RANKED_TOGETHER = 200_000


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Runs (length, first rank, pieces, first sequence, offset) that place all counted lengths.

    Piece ``first rank + i`` of a run goes to sequence ``first sequence + i``. Longer pieces go
    first, each into the open sequence with the least room that fits it. Open sequences with
    equal room are held as runs, so the work depends on the number of lengths, not of pieces.
    """
    runs, sequences = [], 0
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: runs (first sequence, how many)
    free: list[int] = []  # the keys of room, ascending

    def open_run(left: int, first: int, n: int) -> None:
        if left and n:
            if not room[left]:
                bisect.insort(free, left)
            room[left].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, count = 0, counts[length]
        while count:
            at = bisect.bisect_left(free, length)
            if at < len(free):
                left = free[at]
                first, n = room[left].pop()
                if not room[left]:
                    del free[at]
            else:
                left, first, n = capacity, sequences, -(-count // (capacity // length))
                sequences += n
            each = min(left // length, count)
            full = min(n, count // each)
            for k in range(each):
                runs.append((length, rank, full, first, capacity - left + k * length))
                rank += full
            open_run(left - each * length, first, full)
            count -= each * full
            rest = count if full < n and count < each else 0
            for k in range(rest):
                runs.append((length, rank, 1, first + full, capacity - left + k * length))
                rank += 1
            open_run(left - rest * length, first + full, min(1, n - full) if rest else 0)
            count -= rest
            used = full + bool(rest)
            if left < capacity or used < n:
                open_run(left, first + used, n - used)
    return runs


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """(doc_id, copy, piece, start, length, ids) of every whole text, ended with ``end_id``.

    Only documents longer than ``capacity`` are cut. ids holds little-endian unsigned 32-bit
    integers. A null text counts as empty and gives the end id alone. ``copy`` tells rows with
    equal doc_id apart.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_path, end_id)
        for batch in batches:
            for first, ids, offsets in encoder.encode(batch.column("text")):
                tokens = np.diff(offsets)
                pieces = -(-tokens // capacity)
                row = np.repeat(np.arange(len(tokens)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(capacity, tokens[row] - start)
                ends = np.append(0, np.cumsum(length)) * 4
                data = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(row), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4"))])
                keys = [batch.column(c).take(pa.array(first + row)) for c in ("doc_id", "copy")]
                yield pa.RecordBatch.from_arrays(
                    [*keys, pa.array(piece, pa.int32()), pa.array(start), pa.array(length), data.cast(pa.binary())],
                    ["doc_id", "copy", "piece", "start", "length", "ids"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.monotonically_increasing_id().alias("copy"), "text").mapInArrow(
        frees_memory(encode), f"doc_id {key}, copy bigint, piece int, start bigint, length bigint, ids binary")


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to stored pieces, whose ``length`` is at most ``capacity``.

    ``pieces`` is read several times and must give the same rows each time, so store it first.
    Pieces of one length are ranked in groups, so a length that most pieces share is spread over
    many tasks. Existing columns named sequence_id or offset are replaced.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    group = F.pmod(F.xxhash64("doc_id", "copy", "piece"), F.lit(1 << 20))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    if not counts:
        return pieces.select("*", F.lit(0).cast("bigint").alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    groups = spark.createDataFrame(
        [(length, -(-n // RANKED_TOGETHER)) for length, n in counts.items()], "length bigint, groups bigint")
    dealt = pieces.join(F.broadcast(groups), "length").withColumn("group", F.pmod(group, "groups")).drop("groups")
    earlier = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (dealt.groupBy("length", "group").count()
              .select("length", "group", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first")))
    within = Window.partitionBy("length", "group").orderBy("doc_id", "copy", "piece")
    ranked = (dealt.withColumn("rank", F.row_number().over(within) - 1).join(firsts, ["length", "group"])
              .withColumn("rank", F.col("rank") + F.col("first")).drop("group", "first"))

    by_length = defaultdict(list)
    for length, rank, n, sequence, offset in plan_slots(counts, capacity):
        by_length[length].append((rank, n, sequence, offset))
    runs = {length: np.array(sorted(r), np.int64) for length, r in by_length.items()}
    plan = spark.sparkContext.broadcast(runs)

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def slot(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(length), 2), np.int64)
        for value, rows in length.groupby(length.to_numpy()).indices.items():
            ranks, run = rank.to_numpy()[rows], plan.value[value]
            at = np.searchsorted(run[:, 0], ranks, "right") - 1
            out[rows, 0] = run[at, 2] + ranks - run[at, 0]
            out[rows, 1] = run[at, 3]
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    return (ranked.withColumn("slot", slot("length", "rank"))
            .select(*pieces.columns, "slot.sequence_id", "slot.offset"))


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and return its pieces with ids, sequence_id and offset.

    The plan is made without the ids, which are shuffled once, to meet their slots.
    """
    pieces = Workspace(docs.sparkSession, "pieces").keep(token_pieces(docs, tokenizer_path, end_id, capacity))
    return pack_pieces(pieces.drop("ids"), capacity).join(pieces.select("copy", "piece", "ids"), ["copy", "piece"])


def packed_sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, length, doc_ids, ids) with each sequence's pieces joined in order of offset."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    joined = packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), parts.alias("parts"))
    return joined.select("sequence_id", "length", F.col("parts.doc_id").alias("doc_ids"),
                         F.aggregate("parts", F.lit(b""), lambda ids, p: F.concat(ids, p["ids"])).alias("ids"))


def document_packing(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of every document goes in sequences of 4096 tokens, with a checksum.

    Without a path, it uses word_bpe_49k.json of the folder in TOKENIZER_DIR.
    """
    pieces = token_pieces(read_table(spark, data_dir, "documents"),
                          tokenizer_path or tokenizer_file("word_bpe_49k.json"), 1, 4096)
    stored = Workspace(spark, "pieces").keep(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return pack_pieces(stored, 4096).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
