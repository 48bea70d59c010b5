"""Running totals over a whole ordered table, from totals per partition.

Rows are range-partitioned by the order's columns and each task adds up its own part; only one
total per partition is then summed globally.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class PartTotals:
    """The running row count and total of one task's rows, batch by batch."""

    def __init__(self):
        self.part = TaskContext.get().partitionId()
        self._rows = self._total = 0

    def columns(self, amounts: np.ndarray) -> list[pa.Array]:
        """part, _row_in_part and _before_in_part for the next rows, whose amounts are given."""
        n, before = len(amounts), self._total + np.cumsum(amounts) - amounts
        rows = np.arange(self._rows, self._rows + n)
        self._rows += n
        self._total += int(amounts.sum())
        return [pa.array(np.full(n, self.part, np.int32)), pa.array(rows), pa.array(before)]


PART_COLUMNS = ["_part", "_row_in_part", "_before_in_part"]


def in_order(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Rows spread over partitions in ascending order of the columns, nulls first."""
    return df.repartitionByRange(*order).sortWithinPartitions(*order)


def with_part_totals(df: DataFrame, amount: str) -> DataFrame:
    """Add each partition's running row number and total of ``amount``. Store before reuse."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = PartTotals()
        for batch in batches:
            new = totals.columns(batch.column(amount).to_numpy(zero_copy_only=False).astype(np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, *PART_COLUMNS])

    types = ["int", "bigint", "bigint"]
    empty = df.select("*", *(F.lit(None).cast(t).alias(c) for c, t in zip(PART_COLUMNS, types, strict=True)))
    return df.mapInArrow(add, empty.schema)


def global_totals(df: DataFrame, amount: str, whole: DataFrame | None = None) -> DataFrame:
    """Turn stored part totals into row_before and total_before over the whole table.

    When ``df`` holds some of the stored rows only, ``whole`` is the table with all of them.
    """
    parts = (df if whole is None else whole).groupBy("_part").agg(F.count("*").alias("n"), F.sum(amount).alias("total"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_first_row"),
                         F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("_first_total"))
    return (df.join(F.broadcast(parts), "_part")  # one row for each partition
            .withColumn("row_before", F.col("_first_row") + F.col("_row_in_part"))
            .withColumn("total_before", F.col("_first_total") + F.col("_before_in_part"))
            .drop(*PART_COLUMNS, "_first_row", "_first_total"))
