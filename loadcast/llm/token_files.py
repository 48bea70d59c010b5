"""Token ids as Parquet files built for selective reads.

Each row holds one document's ids as a list column. Files are in global order of doc_id and so
are rows within them, row groups and pages have a set size, and ids are dictionary-coded while
keys and positions are delta-coded. A reader that asks for a range of documents, or for the
metadata columns alone, therefore touches few pages.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loadcast.llm.encoding import tokenizer_file, worker_encoder
from loadcast.llm.memory import frees_memory
from loadcast.llm.running import PART_COLUMNS, PartTotals, global_totals, in_order
from loadcast.sources.tables import read_table, scratch_path

FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#_before_in_part": "false",
}


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode every whole text, end it with ``end_id`` and write the files to ``path``.

    ``docs`` has doc_id and text; other columns are ignored. A null text counts as empty, and an
    empty one has the end id alone. Rows without doc_id come first; repeated rows are all kept.
    ``tokenizer_path`` must be readable on every executor.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, totals = worker_encoder(tokenizer_path, end_id), PartTotals()
        for batch in batches:
            for first, ids, offsets in encoder.encode(batch.column("text")):
                n_tokens = np.diff(offsets)
                column = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.view(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(n_tokens)), pa.array(n_tokens),
                     *totals.columns(n_tokens), column], ["doc_id", "n_tokens", *PART_COLUMNS, "ids"])

    key = docs.schema["doc_id"].dataType.simpleString()
    ordered = in_order(docs.select("doc_id", "text"), ["doc_id"])
    (ordered.mapInArrow(frees_memory(encode), f"doc_id {key}, n_tokens bigint, _part int, _row_in_part bigint, "
                                "_before_in_part bigint, ids array<int>")
     .write.options(**FILE_OPTIONS).parquet(path))


def read_tokens(spark: SparkSession, path: str, first_doc: int | None = None,
                last_doc: int | None = None) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of all documents, or of an inclusive range of doc_id.

    start counts the ids of all documents before a document in the whole set of files. It comes
    from the metadata columns, so the ids of documents outside the range are never read.
    """
    stored = spark.read.parquet(path)
    chosen = stored
    if first_doc is not None:
        chosen = chosen.where(chosen.doc_id >= first_doc)
    if last_doc is not None:
        chosen = chosen.where(chosen.doc_id <= last_doc)
    return (global_totals(chosen, "n_tokens", stored)
            .withColumnRenamed("total_before", "start").select("doc_id", "start", "n_tokens", "ids"))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        flat = ids.flatten().to_numpy(zero_copy_only=False).astype("<u4")
        ends = np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False)).tolist()
        sums = [zlib.crc32(flat[a:b]) for a, b in zip([0, *ends], ends, strict=False)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())],
                                         ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_checksums(tokens: DataFrame) -> DataFrame:
    """Replace the ids by the CRC-32 of them as little-endian unsigned 32-bit integers."""
    key = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "start", "n_tokens", "ids").mapInArrow(
        _checksums, f"doc_id {key}, start bigint, n_tokens bigint, ids_crc32 bigint")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back and return position and checksum of each.

    Without a path, it uses byte_bpe_50k.json of the folder in TOKENIZER_DIR.
    """
    path = scratch_path(spark, "tokens")
    write_tokens(read_table(spark, data_dir, "documents"), path,
                 tokenizer_path or tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return token_checksums(read_tokens(spark, path))
