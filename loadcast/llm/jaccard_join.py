"""Near-duplicate documents by an exact Jaccard join on word shingles.

Two documents link when their sets of five-word shingles have a Jaccard similarity of at least
0.8. The join finds every such link, but uses relations between sets to skip most comparisons:

* Equal sets are one set, compared once.
* Each set indexes only the rarest part of its shingles, of which any similar set must share
  one. Index lists are cut into blocks by set size, and a set reads only blocks of sizes it can
  match. Within a block, the positions of a shared shingle bound the common part, and a parity
  bitmap bounds the difference; pairs that fail a bound are skipped.
* Sets that resemble a common pivot form a family. Each is compared with the pivot once. What a
  set shares with any other of its family then follows from the pivot's answer and the few
  shingles in which the two differ from it; sets close to the pivot link without being compared.

The order of shingles by rarity comes from a table of fixed size. It only steers the work: any
order gives the same links.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.llm.components import connected
from loadcast.llm.memory import frees_memory
from loadcast.llm.storage import Workspace
from loadcast.llm.words import shingle_sets
from loadcast.sources.tables import read_table

#: Slots of the rarity table.
SLOTS = 1 << 20
#: Positions of a set's sketch, and how many of them pick pivots.
SKETCH, PIVOTS = 32, 8
#: Most sets, and most shingles, that a family's block should hold.
BLOCK_SETS, BLOCK_SHINGLES = 256, 1 << 21
#: Levels of a large family's sets by their distance from its pivot, up to where links to it end.
LEVELS = 16

SET_SCHEMA = ("doc_id {id}, text_hash bigint, n_shingles bigint, digest binary, sketch array<int>, parity binary, "
              "rarest array<bigint>")


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(shingle_sets(batch.column(0)))
        found, n = np.unique(np.concatenate(sets), return_counts=True) if sets else (np.zeros(0, np.uint64),) * 2
        keep = n >= 3
        yield pa.RecordBatch.from_arrays([pa.array(found[keep].view(np.int64)), pa.array(n[keep].astype(np.int64))],
                                         ["shingle", "n"])


def rarity_table(docs: DataFrame) -> np.ndarray:
    """For each slot of shingle hashes, the power of two of the commonest shingle's documents.

    Shingles that repeat within a batch of documents are counted over the whole corpus.
    """
    counts = docs.select("text").mapInArrow(_frequent, "shingle bigint, n bigint")
    level = F.floor(F.log2("n")).cast("int").alias("level")
    rows = (counts.groupBy("shingle").agg(F.sum("n").alias("n")).where("n >= 16")
            .select(F.shiftrightunsigned("shingle", 44).cast("int").alias("slot"), level)
            .groupBy("slot").agg(F.max("level").alias("level"))).toPandas()
    table = np.zeros(SLOTS, np.uint8)
    table[rows["slot"].to_numpy(int)] = rows["level"].to_numpy(int)
    return table


def _describe(shingles: np.ndarray, rarity: np.ndarray) -> tuple:
    """Identity, sketch, parity bitmap and rarest shingles of one non-empty set."""
    n = len(shingles)
    sketch = np.full(SKETCH, -1, np.int32)
    down = shingles[::-1]
    sketch[(down & np.uint64(SKETCH - 1)).astype(int)] = down >> np.uint64(33)
    bits = 1 << max(6, (n - 1).bit_length())
    parity = np.packbits((np.bincount((shingles & np.uint64(bits - 1)).astype(int), minlength=bits) & 1)
                         .astype(np.uint8))
    levels = rarity[(shingles >> np.uint64(44)).astype(int)]
    first = n - -(-4 * n // 5) + 1
    order = np.argsort(levels, kind="stable")[:first] if levels.any() else slice(first)
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(), sketch, parity.tobytes(), shingles[order]


def _lists(arrays: list[np.ndarray | None], kind: type) -> pa.Array:
    lengths = [0 if a is None else len(a) for a in arrays]
    flat = np.concatenate([a for a in arrays if a is not None] or [np.zeros(0, kind)]).view(kind)
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(flat),
                                    mask=pa.array([a is None for a in arrays], pa.bool_()))


def _index_batches(rarity) -> object:
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sets = list(shingle_sets(part.column("text")))
                rows = [_describe(s, rarity.value) if len(s) else (None,) * 4 for s in sets]
                ids, sketches, parities, rarest = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_hash"), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(ids, pa.binary()), _lists(sketches, np.int32), pa.array(parities, pa.binary()),
                     _lists(rarest, np.int64)],
                    ["doc_id", "text_hash", "n_shingles", "digest", "sketch", "parity", "rarest"])
    return index


def _pivot_links(sets: DataFrame) -> DataFrame:
    """Pairs of a set and a pivot whose sketches agree in at least half of their positions.

    A pivot is the smallest set among those that share a sketch value.
    """
    values = sets.select("set_id", F.posexplode(F.slice("sketch", 1, PIVOTS)).alias("at", "value")).where("value >= 0")
    pivots = (values.groupBy("at", "value").agg(F.min("set_id").alias("pivot"), F.max("set_id").alias("last"))
              .where("pivot < last").drop("last"))
    pairs = values.join(pivots, ["at", "value"]).where("set_id != pivot").select("set_id", "pivot").distinct()
    sketches = sets.select("set_id", "sketch")
    both = (pairs.join(sketches, "set_id")
            .join(sketches.toDF("pivot", "pivot_sketch"), "pivot"))
    same = F.aggregate(F.zip_with("sketch", "pivot_sketch", lambda a, b: (((a == b) & (a >= 0)).cast("int"))),
                       F.lit(0), lambda s, x: s + x)
    used = F.aggregate(F.zip_with("sketch", "pivot_sketch", lambda a, b: (((a >= 0) | (b >= 0)).cast("int"))),
                       F.lit(0), lambda s, x: s + x)
    return both.where(2 * same >= used).select("set_id", "pivot")


def _close_parity(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose bitmaps differ in no more places than similar sets can."""
    def differ(a: bytes, b: bytes) -> int:
        x, y = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
        while len(y) > len(x):
            y = y[:len(y) // 2] ^ y[len(y) // 2:]
        return int(np.bitwise_count(x ^ y).sum())

    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("parity", "other_parity", "sizes"))
        keep = [9 * differ(a, b) <= n for a, b, n in zip(*columns, strict=True)]
        yield batch.select(["set_id", "other"]).filter(pa.array(keep, pa.bool_()))


def _index_links(sets: DataFrame, families: DataFrame) -> DataFrame:
    """Pairs of sets of different families that the index and its bounds can't tell apart."""
    known = (sets.join(families.toDF("set_id", "family"), "set_id", "left")
             .withColumn("family", F.coalesce("family", "set_id")))
    entries = known.select("set_id", "family", "n_shingles", F.posexplode("rarest").alias("at", "shingle"))
    shared = (entries.groupBy("shingle").agg(F.min("family").alias("a"), F.max("family").alias("b"))
              .where("a < b").select("shingle"))
    entries = entries.join(shared, "shingle").withColumn(
        "size_block", F.floor(F.log("n_shingles") / F.log(F.lit(1.25))).cast("int"))
    small = entries.alias("s")
    large = entries.withColumn("size_block", F.explode(F.array("size_block", F.col("size_block") - 1))).alias("l")
    left = F.least(F.col("s.n_shingles") - F.col("s.at"), F.col("l.n_shingles") - F.col("l.at"))
    sizes = F.col("s.n_shingles") + F.col("l.n_shingles")
    pairs = (small.join(large, (F.col("s.shingle") == F.col("l.shingle"))
                        & (F.col("s.size_block") == F.col("l.size_block"))
                        & (F.col("s.family") != F.col("l.family"))
                        & (F.struct("s.n_shingles", "s.set_id") < F.struct("l.n_shingles", "l.set_id"))
                        & (5 * F.col("s.n_shingles") >= 4 * F.col("l.n_shingles"))
                        & (9 * left >= 4 * sizes))
             .select("s.set_id", F.col("l.set_id").alias("other"), sizes.alias("sizes")).distinct())
    bitmaps = sets.select("set_id", "parity")
    return (pairs.join(bitmaps, "set_id").join(bitmaps.toDF("other", "other_parity"), "other")
            .select("set_id", "other", "sizes", "parity", "other_parity")
            .mapInArrow(_close_parity, "set_id bigint, other bigint"))


def _binary_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            sets = pa.array([s.tobytes() for s in shingle_sets(part.column("text"))], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("set_id"), part.column("family"), part.column("copies"), sets],
                                             ["set_id", "family", "copies", "shingles"])


def _links(ids: np.ndarray, sizes: np.ndarray, pivot_size: int, changes: list[np.ndarray], copies: np.ndarray,
           blocks: np.ndarray | None = None) -> pa.Table:
    """Ties each set to the first one that it reaches by links, and counts the rows of linked sets.

    ``changes`` are the shingles that only a set or only the pivot holds. The pivot is the common
    part of all sets but for these, so two sets share the pivot less what either lacks, plus the
    changes that both made. The matrix of common changes is summed over slices of bounded size.
    With ``blocks`` only links between different blocks count.
    """
    lengths = np.array([len(c) for c in changes])
    lacks = (pivot_size + lengths - sizes) // 2
    owner = np.repeat(np.arange(len(ids)), lengths)
    shingles = np.concatenate(changes)
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], owner[order]
    column = np.cumsum(np.append(False, shingles[1:] != shingles[:-1]))[:len(shingles)]
    both = np.zeros((len(ids), len(ids)), np.float32)
    edges = np.searchsorted(column, np.arange(0, column.max(initial=0) + 4097, 4096))
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        made = np.zeros((len(ids), 4096), np.float32)
        made[owner[a:b], column[a:b] % 4096] = 1
        both += made @ made.T
    common = pivot_size - lacks[:, None] - lacks[None, :] + both.astype(np.int64)
    linked = 5 * common >= 4 * (sizes[:, None] + sizes[None, :] - common)
    if blocks is None:
        n_links = linked @ copies - copies
    else:
        n_links = (linked & (blocks[:, None] != blocks[None, :])) @ copies
    root = np.arange(len(ids))
    while True:
        lower = np.where(linked, root[None, :], len(ids)).min(axis=1)
        if (lower == root).all():
            break
        root = lower
    some = np.flatnonzero((root != np.arange(len(ids))) | (n_links > 0))
    return pa.table({"set_id": ids[some], "other": ids[root[some]], "n_links": n_links[some]})


COMPARED = pa.schema([(c, pa.int64()) for c in ("set_id", "other", "n_links", "copies", "size", "pivot_size")]
                     + [("changes", pa.binary())])


def _compare_with_pivot(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """The links of a family that is one block; of a larger one, how each set of a block differs from the pivot."""
    family, block = (k.as_py() for k in key)
    ids, first = np.unique(table["set_id"].to_numpy(), return_index=True)
    raw = table["shingles"].to_pylist()
    sets = [np.frombuffer(raw[i], np.uint64) for i in first]
    pivot = sets[int(np.searchsorted(ids, family))]
    changes = [np.setxor1d(s, pivot, assume_unique=True) for s in sets]
    sizes = np.array([len(s) for s in sets])
    copies, own = (table[c].to_numpy()[first] for c in ("copies", "own"))
    if table["blocks"][0].as_py() == 1:
        links = _links(ids, sizes, len(pivot), changes, copies)
        for field in list(COMPARED)[3:]:
            links = links.append_column(field, pa.nulls(len(links), field.type))
        return links
    here = np.flatnonzero(own == block)  # the pivot is in every block, but belongs to one
    return pa.table([ids[here], np.full(len(here), family), np.zeros(len(here), np.int64), copies[here], sizes[here],
                     np.full(len(here), len(pivot)), pa.array([changes[i].tobytes() for i in here], pa.binary())],
                    schema=COMPARED)


def _compare_changes(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """The links between two blocks of a family, or within one paired with itself."""
    ids, sizes, copies, own = (table[c].to_numpy() for c in ("set_id", "size", "copies", "own"))
    changes = [np.frombuffer(c, np.uint64) for c in table["changes"].to_pylist()]
    return _links(ids, sizes, table["pivot_size"][0].as_py(), changes, copies, None if key[1] == key[2] else own)


def _large_family_links(changed: DataFrame) -> DataFrame:
    """Links inside families of several blocks, from each set's difference to the family's pivot.

    A set that lacks r of the pivot's p shingles and adds a others is 5r + 4a away. Two sets link for
    certain if their distances add up to p at most. Sets are put on levels of a sixteenth of p by
    distance, so such links are counted by level, without comparing the sets. Only blocks on levels
    too far apart for that are compared, by their differences alone.
    """
    n_changes = F.octet_length("changes") / 8
    lacks = (F.col("pivot_size") + n_changes - F.col("size")) / 2
    distance = 5 * lacks + 4 * (n_changes - lacks)
    level = F.least(F.floor(LEVELS * distance / F.col("pivot_size")), F.lit(LEVELS)).cast("int")
    placed = changed.withColumnRenamed("other", "family").withColumn("level", level)
    levels = placed.groupBy("family", "level").agg(
        F.sum("copies").alias("copies"),
        F.greatest(F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum(n_changes) / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    placed = placed.join(levels.groupBy("family").agg(F.collect_list(F.struct("level", "copies", "blocks")).alias("levels")),
                         "family")

    def certain(other):
        return F.col("level") + other["level"] + 2 <= LEVELS

    counted = F.aggregate(F.filter("levels", certain), F.lit(0).cast("bigint"), lambda n, x: n + x["copies"])
    itself = F.when(2 * F.col("level") + 2 <= LEVELS, F.col("copies")).otherwise(0)
    near = placed.select("set_id", F.when(F.col("level") < LEVELS, F.col("family")).otherwise(F.col("set_id")).alias("other"),
                         (counted - itself).alias("n_links"))

    def numbered(i, of):
        return i * (LEVELS + 1) + of

    blocks_here = F.filter("levels", lambda x: x["level"] == F.col("level"))[0]["blocks"]
    others = F.flatten(F.transform(F.filter("levels", lambda x: ~certain(x)), lambda x: F.transform(
        F.sequence(F.lit(0), x["blocks"] - 1), lambda i: numbered(i, x["level"]))))
    compared = (placed.withColumn("own", numbered(F.pmod(F.xxhash64("set_id"), blocks_here).cast("int"), F.col("level")))
                .select("set_id", "family", "copies", "size", "pivot_size", "changes", "own", F.explode(others).alias("with"))
                .groupBy("family", F.least("own", "with").alias("a"), F.greatest("own", "with").alias("b"))
                .applyInArrow(_compare_changes, "set_id bigint, other bigint, n_links bigint"))
    return near.unionByName(compared)


def _exact_links(docs: DataFrame, sets: DataFrame, families: DataFrame, work: Workspace) -> DataFrame:
    """Links inside each family, exact, as ties to the first set reached and numbers of linked rows.

    Each set is compared once with its family's pivot, in blocks. A family of one block is settled
    there; the answers of a larger one are derived from the differences found.
    """
    members = families.union(families.select("root", "root").distinct()).toDF("set_id", "family")
    members = members.join(sets.select("set_id", "doc_id", "text_hash", "n_shingles", "copies"), "set_id")
    blocks = members.groupBy("family").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    same_row = F.col("d.doc_id").eqNullSafe(F.col("m.doc_id")) & (F.col("d.text_hash") == F.col("m.text_hash"))
    texts = docs.alias("d").join(members.alias("m"), same_row).select("m.set_id", "m.family", "m.copies", "d.text")
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    everywhere = F.when(F.col("set_id") == F.col("family"), F.sequence(F.lit(0), F.col("blocks") - 1))
    compared = work.keep(
        texts.mapInArrow(frees_memory(_binary_sets), "set_id bigint, family bigint, copies bigint, shingles binary")
        .join(blocks, "family").withColumn("own", own)
        .withColumn("block", F.explode(F.coalesce(everywhere, F.array("own"))))
        .groupBy("family", "block").applyInArrow(
            _compare_with_pivot, "set_id bigint, other bigint, n_links bigint, copies bigint, size bigint, "
                                 "pivot_size bigint, changes binary"))
    columns = ["set_id", "other", "n_links"]
    links = work.keep(compared.where("changes is null").select(columns)
                      .unionByName(_large_family_links(compared.where("changes is not null"))))
    work.drop(compared)
    return links


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, n_links) for each row of ``docs``, which has doc_id and text.

    n_links counts the other rows that the row links with. component_id is the smallest doc_id
    that links lead to, the row's own included. A text that is null or has no word has no shingles
    and links with nothing; one with fewer than five words has them all as its one shingle.
    Repeated rows are linked like any equal texts.
    Rows without doc_id take part; a component of such rows alone has a null component_id.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "jaccard")
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    rarity = spark.sparkContext.broadcast(rarity_table(docs))
    indexed = work.keep(docs.mapInArrow(frees_memory(_index_batches(rarity)),
                                        SET_SCHEMA.format(id=docs.schema["doc_id"].dataType.simpleString())))
    copies = indexed.groupBy("digest").agg(F.count("*").alias("copies"))
    sets = work.keep(indexed.where("n_shingles > 0").dropDuplicates(["digest"]).join(copies, "digest")
                     .withColumn("set_id", F.monotonically_increasing_id()))
    rows = work.keep(indexed.select("doc_id", "n_shingles", "digest"))
    work.drop(indexed)
    pivots = work.keep(_pivot_links(sets))
    families = connected(pivots, work)
    candidates = work.keep(pivots.union(_index_links(sets, families)))
    families = connected(candidates, work)
    links = _exact_links(docs, sets, families, work)
    roots = connected(links.select("set_id", "other"), work).toDF("set_id", "root")
    linked = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))

    named = (sets.select("digest", "set_id", "copies").join(roots, "set_id", "left").join(linked, "set_id", "left")
             .select("digest", F.coalesce("root", "set_id").alias("root"),
                     (F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links")))
    rows_to_roots = rows.join(named, "digest", "left")
    least = rows_to_roots.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    result = work.keep(rows_to_roots.join(least, "root", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links")))
    work.drop(rows, sets, pivots, candidates, links)
    return result


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's shingle count, near-duplicate component and number of links, over the whole table."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
