import random
import re

from loadcast.llm.jaccard_join import near_duplicates


def brute_force(rows):
    """Shingle sets by plain words, links by comparing every pair, components by flooding."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        width = min(5, len(words))
        sets.append({tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set())
    holders = {}
    for i, s in enumerate(sets):
        for shingle in s:
            holders.setdefault(shingle, []).append(i)
    links = {i: {j for j in {j for s in sets[i] for j in holders[s]}
                 if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])} for i in range(len(sets))}
    out, done = [], {}
    for i in range(len(sets)):
        if i not in done:
            seen, todo = {i}, [i]
            while todo:
                new = links[todo.pop()] - seen
                seen |= new
                todo += new
            ids = [rows[k][0] for k in seen if rows[k][0] is not None]
            done |= {k: min(ids, default=None) for k in seen}
        out.append((rows[i][0], len(sets[i]), done[i] if sets[i] else rows[i][0], len(links[i] - {i})))
    return sorted(out, key=str)


def found(docs):
    return sorted((tuple(r) for r in near_duplicates(docs).collect()), key=str)


def test_made_up_copies_and_odd_rows(spark, monkeypatch):
    draw = random.Random(5)

    def word():  # noise words, made up for the test
        return "".join(draw.choices("abcdeé", k=draw.randint(1, 4)))

    passage = [word() for _ in range(60)]
    texts = [None, "", " \t\n", "one", "One", "one two", "a b c d e", "A  b\nc d\te", "x" * 5000]
    for _ in range(12):
        base = [word() for _ in range(draw.randint(8, 400))]
        texts += [" ".join(base + passage * draw.randint(0, 1)) for _ in range(2)]
        for _ in range(draw.randint(1, 25)):
            copy = list(base)
            for _ in range(draw.randint(0, max(1, len(base) // 30))):
                copy[draw.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, texts[20]), (3, texts[30]), (40, texts[40]), (40, texts[41])]
    docs = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id bigint, text string, n_shingles int")
    wanted = brute_force(rows)
    assert found(docs) == wanted
    monkeypatch.setattr("loadcast.llm.jaccard_join.BLOCK_SETS", 4)
    assert found(docs) == wanted
    assert found(docs.limit(0)) == []


def test_whole_table_equals_brute_force(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    assert found(docs) == brute_force([tuple(r) for r in docs.collect()])
