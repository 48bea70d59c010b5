"""Mixing sources to target weights, spread evenly over output shards.

Each source is dealt into blocks of documents by a hash. A source's target says how many passes
over all its blocks it gets, and which further blocks bring it closest to the target. A
splitting tree then deals these exact block quotas to the output shards: it halves the shards
again and again and draws each half's share of every source from the multivariate
hypergeometric distribution, so shards get random but exact shares. Each shard takes the next
blocks of every source's own random order, and its rows are shuffled within the shard.

Blocks are chosen and dealt in tasks grouped by source. Only one total and one quota for each source
reach the driver, where the tree is drawn.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.llm.storage import Workspace
from loadcast.sources.tables import read_table

#: Most times that a document is taken.
MOST_COPIES = 3


def shared_targets(sizes: Sequence[int], weights: Sequence[float], most: float = MOST_COPIES) -> list[float]:
    """Split the sum of all sizes by weight; no target exceeds ``most`` times its size.

    What a source can't take is shared by the others, again by weight.
    """
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    targets, open_ = np.zeros(len(sizes)), np.ones(len(sizes), bool)
    left = sizes.sum()
    while open_.any():
        share = left * weights / weights[open_].sum()
        above = open_ & (share > most * sizes)
        if not above.any():
            targets[open_] = share[open_]
            break
        targets[above] = most * sizes[above]
        left -= targets[above].sum()
        open_ &= ~above
    return targets.tolist()


def chosen_copies(words: np.ndarray, target: float, order: np.ndarray) -> np.ndarray:
    """How often to take each block, so that the words taken come closest to the target.

    All blocks get the same number of whole passes. Then blocks are added in random order while
    they fit, and the smallest one left if that ends nearer.
    """
    total = int(words.sum())
    passes = min(MOST_COPIES, int(target // total)) if total else 0
    copies = np.full(len(words), passes)
    gap = target - passes * total
    if passes == MOST_COPIES or not total:
        return copies
    for b in order:
        if 0 < words[b] <= gap:
            copies[b] += 1
            gap -= words[b]
    rest = np.flatnonzero((copies == passes) & (words > 0))
    if len(rest):
        least = rest[words[rest].argmin()]
        if abs(gap - words[least]) < abs(gap):
            copies[least] += 1
    return copies


def split_quotas(quotas: np.ndarray, shards: int, draw: np.random.Generator) -> np.ndarray:
    """Deal each source's quota of blocks to ``shards`` shards with near equal totals."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    half = draw.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.concatenate([split_quotas(half, left, draw), split_quotas(quotas - half, shards - left, draw)])


def _plan(totals: DataFrame, targets: DataFrame, shards: int, seed: int, work: Workspace) -> DataFrame:
    """(_source, _block, mix_shards): the shard of each copy of each block taken."""
    def draw(rows: pd.DataFrame, step: int) -> np.random.Generator:
        return np.random.default_rng([seed, step, zlib.crc32(rows["_source"].iloc[0].encode())])

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_block")
        order = draw(rows, 0).permutation(len(rows))
        return rows[["_source", "_block"]].assign(
            copies=chosen_copies(rows["words"].to_numpy(), rows["target"].iloc[0], order))

    def deal(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_block")
        queue = draw(rows, 1).permutation(np.repeat(rows["_block"].to_numpy(), rows["copies"]))
        shard = np.repeat(np.arange(shards), np.array(rows["dealt"].iloc[0], np.int64))
        dealt = pd.DataFrame({"_block": queue, "mix_shards": shard}).groupby("_block", as_index=False).agg(list)
        return dealt.assign(_source=rows["_source"].iloc[0])[["_source", "_block", "mix_shards"]]

    spark = totals.sparkSession
    chosen = work.keep(totals.join(targets, "_source").groupBy("_source").applyInPandas(
        choose, "_source string, _block int, copies bigint"))
    quotas = chosen.groupBy("_source").agg(F.sum("copies").alias("n")).orderBy("_source").toPandas()
    tree = split_quotas(quotas["n"].to_numpy(np.int64), shards, np.random.default_rng(seed))
    dealt = spark.createDataFrame(list(zip(quotas["_source"].tolist(), tree.T.tolist(), strict=True)),
                                  "_source string, dealt array<bigint>")
    return work.keep(chosen.where("copies > 0").join(dealt, "_source").groupBy("_source").applyInPandas(
        deal, "_source string, _block int, mix_shards array<int>"))


def mix_plan(docs: DataFrame, weight_of: Callable[[int], float], shards: int = 16, blocks: int = 1024,
             seed: int = 1) -> DataFrame:
    """Add size, source_size, target and mix_shards to ``docs``, which has doc_id, text and source.

    size counts words, separated by ASCII white space, and 0 for a null text. Sources are
    numbered by code point, a null source last, and ``weight_of`` gives a number's weight.
    mix_shards lists the shard of each copy of the row that the mix takes, none to three. Rows
    equal in doc_id and text share a block. Existing columns with these names are replaced.
    Reruns give the same mix.
    """
    work = Workspace(docs.sparkSession, "mix")
    docs = docs.drop("size", "source_size", "target", "mix_shards")
    words = F.size(F.split(F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x09-\x0D\x20]+", " ")), " "))
    has_word = F.coalesce("text", F.lit("")).rlike(r"[^\x09-\x0D\x20]")
    sized = docs.withColumns({
        "size": F.when(has_word, words).otherwise(0).cast("bigint"),
        "_source": F.coalesce(F.concat(F.lit("s"), "source"), F.lit("t")),
        "_block": F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(blocks)).cast("int")})
    totals = work.keep(sized.groupBy("_source", "_block").agg(F.sum("size").alias("words")))
    sources = totals.groupBy("_source").agg(F.sum("words").alias("n")).orderBy("_source").toPandas()
    if sources.empty:
        return docs.select("*", F.lit(0).cast("bigint").alias("size"), F.lit(0).cast("bigint").alias("source_size"),
                           F.lit(0.0).alias("target"), F.array().cast("array<int>").alias("mix_shards"))
    targets = shared_targets(sources["n"].to_numpy(), [weight_of(i) for i in range(len(sources))])
    known = docs.sparkSession.createDataFrame(list(zip(sources["_source"].tolist(), sources["n"].tolist(), targets, strict=True)),
                                              "_source string, source_size bigint, target double")
    plan = _plan(totals, known, shards, seed, work)
    # Both tables are small unless there are very many sources, and Spark broadcasts them by their size.
    return (sized.join(known, "_source").join(plan, ["_source", "_block"], "left")
            .select(*docs.columns, "size", "source_size", "target",
                    F.coalesce("mix_shards", F.array().cast("array<int>")).alias("mix_shards")))


def mixed(planned: DataFrame, seed: int = 1) -> DataFrame:
    """The rows that the mix takes, one for each copy, with their ``shard``, shuffled within shards."""
    kept = [c for c in planned.columns if c not in ("mix_shards", "shard")]
    rows = planned.select(*kept, F.posexplode("mix_shards").alias("_copy", "shard"))
    return (rows.withColumn("_place", F.xxhash64(F.lit(seed), "doc_id", "text", "_copy"))
            .repartition("shard", F.pmod("_place", F.lit(64))).sortWithinPartitions("shard", "_place")
            .drop("_copy", "_place"))


def five_two_one(number: int) -> float:
    """Weights 5, 2, 1, repeating."""
    return (5.0, 2.0, 1.0)[number % 3]


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which shards of a mix of all sources take each document, and how many of its words, repeats counted."""
    planned = mix_plan(read_table(spark, data_dir, "documents").select("doc_id", "source", "text"), five_two_one)
    return planned.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("mix_shards")).alias("taken"),
                          "mix_shards")
