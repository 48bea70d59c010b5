"""Contiguous shards of nearly equal size.

Rows keep one global order. Their sizes are summed along it, from totals per partition, and the
order is cut where the running size passes equal targets, so a shard's size differs from the
others' by about one row at most, however sizes are spread.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadcast.llm.running import global_totals, in_order, with_part_totals
from loadcast.llm.storage import Workspace
from loadcast.sources.tables import read_table


def contiguous_shards(df: DataFrame, order: Sequence[str], shards: int, size: str = "size") -> DataFrame:
    """Add ``shard`` (from 0) and ``slot``, the row's gapless place in its shard.

    A row belongs to the shard that holds the middle of its bytes. Rows that are equal in all
    ``order`` columns are interchangeable; nulls come first. Existing columns named shard or slot
    are replaced. Sizes must be positive. Carry keys rather than texts: all columns are shuffled.
    """
    work = Workspace(df.sparkSession, "shards")
    placed = work.keep(with_part_totals(in_order(df.drop("shard", "slot"), order), size))
    rows = global_totals(placed, size)
    total = placed.agg(F.sum(size)).first()[0] or 1
    rows = rows.withColumn("shard", F.expr(
        f"cast(((2 * total_before + `{size}`) * {shards}) div {2 * total} as int)"))
    firsts = F.broadcast(rows.groupBy("shard").agg(F.min("row_before").alias("_first")))  # one row for each shard
    return (rows.join(firsts, "shard").withColumn("slot", F.col("row_before") - F.col("_first"))
            .select(*[c for c in placed.columns if c not in ("_part", "_row_in_part", "_before_in_part")],
                    "shard", "slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 contiguous shards of nearly equal bytes, with a checksum of each text.

    A document's size is its text's UTF-8 bytes plus eight; a null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return contiguous_shards(docs, ["doc_id", "size", "text_crc32"], 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
