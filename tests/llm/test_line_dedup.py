import duckdb

from loadcast.llm.line_dedup import LINE_DEDUP_SQL, drop_repeated_passages


def cleaned(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    return {r["doc_id"]: r["text"] for r in drop_repeated_passages(docs).collect()}


def test_later_passage_goes_and_first_stays(spark):
    got = cleaned(spark, ["x\na\nb\nc\nd\ny", "p\na\nb\nc\nd\nq", "a\nb", "a\nb\nz"])
    assert got == {0: "x\na\nb\nc\nd\ny", 1: "p\nq", 2: "a\nb", 3: "a\nb\nz"}


def test_first_occurrence_stays_whole_when_windows_overlap(spark):
    assert cleaned(spark, ["a\na\na\na\na"]) == {0: "a\na\na"}


def test_odd_rows(spark):
    rows = [(None, "a\nb\nc", 1), (2, "a\n\nb\n \nc\n", 2), (3, None, 3), (4, "", 4), (5, "k\nl\nm", 5), (5, "k\nl\nm", 6)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, removed int")
    got = {r["removed"]: (r["text"], r["n_lines"], r["n_removed"]) for r in drop_repeated_passages(docs).collect()}
    assert got == {1: ("a\nb\nc", 3, 0), 2: ("\n \n", 6, 3), 3: (None, 0, 0), 4: ("", 1, 0), 5: ("k\nl\nm", 3, 0),
                   6: ("k\nl\nm", 3, 0)}
    assert drop_repeated_passages(docs.limit(0)).count() == 0


def test_equals_sql_over_whole_table(spark, data_root):
    path = f"{data_root}/sf0.01/documents.parquet"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{path}'")
    wanted = con.execute(LINE_DEDUP_SQL).fetchall()
    docs = spark.read.parquet(path).select("doc_id", "text")
    got = [tuple(r) for r in drop_repeated_passages(docs).collect()]
    blank = [(a, b or "", c, d) for a, b, c, d in wanted]
    assert sorted(got) == sorted(blank)
    assert any(r[3] for r in got)


def test_lines_of_white_space_are_blank(spark):
    text = "c\r\n\r\n \t\r\n\r\n\x0b\r\nd"
    docs = spark.createDataFrame([(1, text), (2, "a\r\n\r\nb\r\nc"), (3, "x\n a\t\n\nb\nc\r")], "doc_id bigint, text string")
    found = {r["doc_id"]: r["text"] for r in drop_repeated_passages(docs).collect()}
    assert found == {1: text, 2: "a\r\n\r\nb\r\nc", 3: "x\n"}
