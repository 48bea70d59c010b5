"""Removal of repeated passages, found by overlapping windows of three lines.

Every three consecutive lines of a document form a window; lines of white space are skipped over. A
window that occurs more than once in the corpus is kept where it stands first, in order of
doc_id and line. Lines covered by its later occurrences are removed, unless they also belong to
a repeated window's first occurrence, so each removed passage stays whole in one place.

Everything is built-in DataFrame functions. Only hashes of windows are shuffled to find repeats,
counted within tasks first, so a window that a third of all documents share is no bottleneck.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.sources.tables import read_table

WINDOW = 3
WHITE_SPACE = " \t\v\f\r"

#: The cleaned text, line counts and removed positions of a small table, for tests.
LINE_DEDUP_SQL = """
WITH split AS (
    SELECT doc_id, unnest(string_split(text, chr(10))) AS line, generate_subscripts(string_split(text, chr(10)), 1) AS pos
    FROM documents),
lines AS (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare FROM split),
filled AS (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY pos) AS n FROM lines WHERE bare <> ''),
windows AS (
    SELECT a.doc_id, a.n, a.pos AS a1, b.pos AS a2, c.pos AS a3, [a.bare, b.bare, c.bare] AS body
    FROM filled a JOIN filled b ON b.doc_id = a.doc_id AND b.n = a.n + 1
    JOIN filled c ON c.doc_id = a.doc_id AND c.n = a.n + 2),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY body ORDER BY doc_id, n) AS nth, count(*) OVER (PARTITION BY body) AS times
    FROM windows),
covered AS (
    SELECT doc_id, unnest([a1, a2, a3]) AS pos, nth > 1 AS later FROM ranked WHERE times > 1),
removed AS (SELECT doc_id, pos FROM covered GROUP BY ALL HAVING bool_and(later))
SELECT doc_id, string_agg(line, chr(10) ORDER BY pos) FILTER (WHERE r.pos IS NULL) AS text,
       count(*) AS n_lines, count(r.pos) AS n_removed
FROM lines l LEFT JOIN removed r USING (doc_id, pos) GROUP BY doc_id
"""


def _windows() -> F.Column:
    """The windows of ``lines``: positions of their lines, and two hashes that name them."""
    bare = F.transform("lines", lambda line: F.btrim(line, F.lit(WHITE_SPACE)))
    keyed = F.transform(bare, lambda line, i: F.struct(i.alias("at"), F.xxhash64(line).alias("key"),
                                                       (line != "").alias("filled")))
    return F.expr(f"""
        transform(if(size(filled) >= {WINDOW}, sequence(0, size(filled) - {WINDOW}), array()), i -> struct(
            array(filled[i].at, filled[i + 1].at, filled[i + 2].at) as places,
            xxhash64(filled[i].key, filled[i + 1].key, filled[i + 2].key) as a,
            xxhash64(filled[i + 2].key, filled[i].key, filled[i + 1].key, 1) as b))"""), F.filter(
                keyed, lambda x: x["filled"])


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from text, plus n_lines and n_removed.

    ``docs`` has doc_id and text; all its columns are kept, and existing ones named n_lines or
    n_removed are replaced. A null text stays null, with no lines. Texts with fewer than three
    lines that aren't blank have no window and stay as they are. Rows equal in doc_id and text
    are one document: they lose the same lines, and the first occurrence stays in each. Rows
    without doc_id come first.
    """
    windows, filled = _windows()
    key = [F.xxhash64("doc_id", "text"), F.xxhash64("text", "doc_id", F.lit(1))]
    rows = docs.drop("n_lines", "n_removed").select(
        F.struct("*").alias("row"), key[0].alias("row_a"), key[1].alias("row_b"),
        F.split("text", "\n", -1).alias("lines"))
    found = (rows.select("row_a", "row_b", "row.doc_id", filled.alias("filled"))
             .select("row_a", "row_b", "doc_id", F.explode(windows).alias("w"))
             .select("w.a", "w.b", "w.places", F.struct("doc_id", "row_a", "row_b", F.col("w.places")[0]).alias("stand")))
    repeated = (found.groupBy("a", "b").agg(F.min("stand").alias("first"), F.count("*").alias("times"))
                .where("times > 1").drop("times"))
    removed = (found.join(repeated, ["a", "b"])
               .select("stand.row_a", "stand.row_b", F.explode("places").alias("place"),
                       (F.col("stand") != F.col("first")).alias("later"))
               .groupBy("row_a", "row_b", "place").agg(F.min("later").alias("later")).where("later")
               .groupBy("row_a", "row_b").agg(F.collect_list("place").alias("removed")))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed")
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n"))
    return (rows.join(removed, ["row_a", "row_b"], "left")
            .select(F.col("row").withField("text", text).alias("row"),
                    F.when(F.col("lines").isNull(), 0).otherwise(F.size("lines")).cast("bigint").alias("n_lines"),
                    F.when(F.col("removed").isNull(), 0).otherwise(F.size("removed")).cast("bigint").alias("n_removed"))
            .select("row.*", "n_lines", "n_removed"))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without passages that stand earlier in the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_passages(docs)
