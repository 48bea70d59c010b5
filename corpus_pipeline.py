"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns those it keeps, with the same
columns; the last returns token pieces with their place in a training sequence. ``run`` chains
the stages and stores each result in the cluster's shared folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.llm.encoding import tokenizer_file
from loadcast.llm.jaccard_join import near_duplicates
from loadcast.llm.language_id import held_out, identify, train
from loadcast.llm.line_dedup import drop_repeated_passages
from loadcast.llm.mixing import five_two_one, mix_plan, mixed
from loadcast.llm.packing import pack_documents
from loadcast.llm.storage import Workspace
from loadcast.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language the classifier can't tell, among them those without letters."""
    return identify(docs, train(docs.where(~held_out()))).where("accepted").select(docs.columns)


def unrepeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand earlier in the corpus, and drop documents of which nothing is left."""
    cut = F.col("n_removed") > 0
    left = drop_repeated_passages(docs).where(~cut | F.col("text").rlike(r"[^\x09-\x0D\x20]"))
    return left.withColumn("n_chars", F.when(cut, F.length("text").cast("bigint")).otherwise(F.col("n_chars"))).select(
        docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: one with the smallest doc_id, if any has one.

    A doc_id may be missing, repeated or shared by different texts, so a row goes by its place in the
    Parquet files of ``docs``; rows from elsewhere are stored first. The rows to keep are marked in bitmaps, a
    bit for each row, so texts needn't be shuffled to meet them.
    """
    work = Workspace(spark, "groups")
    try:
        docs.select("_metadata.row_index").schema
    except AnalysisException:
        docs = work.keep(docs)
    row = F.col("_metadata.row_index")
    placed = docs.withColumns({"_file": F.xxhash64("_metadata.file_path"), "_part": F.shiftright(row, 15), "_bit": row % 32768})
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_file", "_part", "_bit")
    groups = near_duplicates(placed.select(key.alias("doc_id"), "text"))
    kept = work.keep(groups.where(F.col("doc_id") == F.col("component_id")).groupBy("doc_id._file", "doc_id._part").agg(
        F.bitmap_construct_agg("doc_id._bit").alias("_marks")))
    mark = F.expr("getbit(cast(conv(hex(substring(_marks, cast(_bit div 8 as int) + 1, 1)), 16, 10) as int), cast(_bit % 8 as int))")
    return placed.join(kept, ["_file", "_part"]).where(mark == 1).select(docs.columns)


def weighted_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take sources by weight: documents appear none to three times, in shuffled shards."""
    return mixed(mix_plan(docs, five_two_one)).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 4096 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), 1, 4096)


STAGES = [
    ("language", known_language),
    ("lines", unrepeated_passages),
    ("near duplicates", one_of_each_group),
    ("mix", weighted_mix),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs, work = read_table(spark, sf_dir, "documents"), Workspace(spark, "corpus")
    for _, stage in STAGES:
        docs = work.keep(stage(spark, docs, sf_dir))
    return docs
