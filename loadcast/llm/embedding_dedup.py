"""Near-duplicate embeddings by Euclidean locality-sensitive hashing.

Vectors are scaled to length one, where a high cosine is a small Euclidean distance. Each of
several tables projects them on random Gaussian directions and cuts every projection into cells
of a fixed width; vectors in the same cells share a bucket. Within buckets, cosines are computed
exactly in double precision, so no false link remains.

Equal vectors are one class, compared once. A large bucket is cut into blocks, and every pair of
blocks is compared in a task of its own. A pair that meets in several tables counts in the first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.llm.components import connected
from loadcast.llm.storage import Workspace
from loadcast.sources.tables import read_table

#: With these, vectors at cosine 0.98 meet in some table with a probability over 0.999.
TABLES, PROJECTIONS, CELL_WIDTH = 32, 10, 1.2
BLOCK_VECTORS = 1024


def _cells(unit: np.ndarray) -> np.ndarray:
    """A bucket for each vector (row) in each table, as 64-bit hashes of the cells."""
    draw = np.random.default_rng(unit.shape[1])
    directions = draw.normal(size=(unit.shape[1], TABLES * PROJECTIONS))
    shifts = draw.uniform(0, CELL_WIDTH, TABLES * PROJECTIONS)
    cells = np.floor((unit @ directions + shifts) / CELL_WIDTH).astype(np.int64)
    factors = draw.integers(1, 1 << 62, (TABLES, PROJECTIONS)) * 2 + 1
    return (cells.reshape(-1, TABLES, PROJECTIONS) * factors).sum(axis=2)


def _classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name the class of each usable vector by a digest of label and values."""
    for batch in batches:
        ids, vectors = [], []
        for label, values in zip(batch.column("label").to_pylist(), batch.column("embedding"), strict=True):
            v = np.array([], float)
            if label is not None and values.is_valid and not values.values.null_count:
                v = values.values.to_numpy().astype(float)
            usable = len(v) and np.isfinite(v).all() and v.any()
            vectors.append((v + 0.0).tobytes() if usable else None)
            ids.append(hashlib.blake2b(repr(label).encode() + b"/" + vectors[-1], digest_size=16).digest() if usable else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), pa.array(ids, pa.binary()), pa.array(vectors, pa.binary()),
             batch.column("label").cast(pa.string())], ["vec_id", "class", "vector", "label"])


def _unit(vectors: list[bytes]) -> np.ndarray:
    x = np.array([np.frombuffer(v) for v in vectors])
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = batch.column("vector").to_pylist()
        cells = np.zeros((len(vectors), TABLES), np.int64)
        for size in {len(v) for v in vectors}:
            rows = [i for i, v in enumerate(vectors) if len(v) == size]
            cells[rows] = _cells(_unit([vectors[i] for i in rows])) + size
        column = pa.ListArray.from_arrays(pa.array(np.arange(len(vectors) + 1) * TABLES, pa.int32()), pa.array(cells.ravel()))
        yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, "buckets"])


def _links(least_cosine: float):
    def link(key: tuple, table: pa.Table) -> pa.Table:
        """For each class with links in this pair of blocks: how many vectors it links, and a class it leads to."""
        at, ids = key[0].as_py(), table["class"].to_pylist()
        vectors = table["vector"].to_pylist()
        size = len(vectors[0])
        if any(len(v) != size for v in vectors):  # of another dimension, met by a hash's chance
            table = table.filter(pa.array([len(v) == size for v in vectors]))
            ids, vectors = table["class"].to_pylist(), table["vector"].to_pylist()
        unit = _unit(vectors)
        own, copies = table["own"].to_numpy(), table["copies"].to_numpy()
        cells = np.array(table["buckets"].to_pylist())
        linked = unit @ unit.T >= least_cosine
        np.fill_diagonal(linked, False)
        if key[3] != key[4]:
            linked &= own[:, None] != own[None, :]
        for earlier in range(at):
            linked &= cells[:, None, earlier] != cells[None, :, earlier]
        root = np.arange(len(ids))
        while True:
            lower = np.minimum(root, np.where(linked, root[None, :], len(ids)).min(axis=1))
            if (lower == root).all():
                break
            root = lower
        has = np.flatnonzero(linked.any(axis=1))
        return pa.table({"class": pa.array([ids[i] for i in has], pa.binary()),
                         "leads_to": pa.array([ids[root[i]] for i in has], pa.binary()),
                         "n": pa.array((linked[has] @ copies).astype(np.int64))})
    return link


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors`` (vec_id, embedding, label).

    Only vectors with equal labels are compared. n_links counts the other rows that a row links
    with directly, equal vectors included; component_id is the smallest vec_id that links lead
    to. ``kept`` marks the row that stands for its component. A vector that is null, empty or
    all zero, or holds a null or a number that isn't finite, links with nothing, and neither does
    one without label or of another dimension. Repeated rows link with each other.
    """
    work = Workspace(vectors.sparkSession, "vectors")
    key = vectors.schema["vec_id"].dataType.simpleString()
    rows = work.keep(vectors.select("vec_id", "label", "embedding").mapInArrow(
        _classes, f"vec_id {key}, class binary, vector binary, label string"))
    classes = work.keep(rows.where("class is not null").groupBy("class", "label", "vector")
                        .agg(F.count("*").alias("copies"))
                        .mapInArrow(_buckets, "class binary, label string, vector binary, copies bigint, buckets array<bigint>"))
    places = classes.select("class", "label", F.posexplode("buckets").alias("at", "bucket"))
    shared = (places.groupBy("at", "label", "bucket").count().where("count > 1")
              .withColumn("blocks", F.ceil(F.col("count") / BLOCK_VECTORS).cast("int")).drop("count"))
    met = places.join(shared, ["at", "label", "bucket"]).join(classes.drop("label"), "class")
    found = work.keep(
        met.withColumn("own", F.pmod(F.xxhash64("class"), "blocks").cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .groupBy("at", "label", "bucket", F.least("own", "with").alias("a"), F.greatest("own", "with").alias("b"))
        .applyInArrow(_links(least_cosine), "class binary, leads_to binary, n bigint"))
    roots = connected(found.select("class", "leads_to"), work).toDF("class", "root")
    known = (classes.select("class", "copies").join(found.groupBy("class").agg(F.sum("n").alias("n")), "class", "left")
             .join(roots, "class", "left")
             .select("class", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
                     F.coalesce("root", "class").alias("root")))
    linked = rows.select("vec_id", "class").join(known, "class", "left")
    least = linked.where("root is not null").groupBy("root").agg(F.min("vec_id").alias("least"))
    component = F.when(F.col("root").isNull(), F.col("vec_id")).otherwise(F.col("least"))
    result = work.keep(linked.join(least, "root", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept")))
    work.drop(rows, classes, found)
    return result


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and components of all embeddings."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
