from corpus_pipeline import one_of_each_group


def test_one_row_of_each_group_stays(spark):
    def words(kind, n=60):  # made-up text
        return " ".join(f"{kind}{i}" for i in range(n))

    rows = [(1, words("a"), "x"), (1, words("a"), "x"), (1, words("a"), "y"),  # deliveries of one row
            (2, words("b"), "x"), (3, words("c"), "x"), (3, words("b"), "x"),  # two texts share a doc_id
            (None, words("d"), "x"), (None, words("e"), "x"), (None, words("e", 59), "x"), (None, words("a"), "x"),
            (9, words("f"), "x"), (8, words("f", 61), "x"), (None, words("f"), "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    left = one_of_each_group(spark, docs, "")
    assert left.columns == docs.columns
    got = sorted((r["text"].split()[0], r["doc_id"]) for r in left.collect())
    assert got == [("a0", 1), ("b0", 2), ("c0", 3), ("d0", None), ("e0", None), ("f0", 8)]
    assert one_of_each_group(spark, docs.limit(0), "").count() == 0
