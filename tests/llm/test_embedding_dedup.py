import numpy as np

from loadcast.llm.embedding_dedup import near_duplicate_vectors


def brute_force(rows, least=0.98):
    """Links by comparing every pair, and components by flooding."""
    def usable(v, label):
        return label is not None and v and None not in v and np.isfinite(v).all() and np.any(v)

    links = {i: set() for i in range(len(rows))}
    unit = [np.array(v, float) / np.linalg.norm(np.array(v, float)) if usable(v, x) else None for _, v, x in rows]
    for i, (_, _, a) in enumerate(rows):
        for j, (_, _, b) in enumerate(rows[:i]):
            if a == b and unit[i] is not None and unit[j] is not None and len(unit[i]) == len(unit[j]) \
                    and unit[i] @ unit[j] >= least:
                links[i].add(j)
                links[j].add(i)
    out = []
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        least_id = min(rows[k][0] for k in seen)
        out.append((rows[i][0], len(links[i]), least_id, rows[i][0] == least_id))
    return sorted(out)


def test_equals_brute_force(spark, monkeypatch):
    draw = np.random.default_rng(3)
    rows = []
    for c in range(40):
        centre = draw.normal(size=32)
        for _ in range(draw.integers(1, 12)):
            v = centre + draw.normal(size=32) * draw.choice([0.0, 0.05, 0.1, 0.14])
            rows.append((len(rows), v.astype("f4").tolist(), int(c % 3)))
    nan = float("nan")
    odd = [None, [], [0.0] * 32, [nan] + [1.0] * 31, [None] + [1.0] * 31, [1.0, 1.0], [2.0, 2.0]]
    rows += [(len(rows) + i, v, 1) for i, v in enumerate(odd)] + [(999, rows[0][1], None)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    wanted = brute_force(rows)
    assert sorted(tuple(r) for r in near_duplicate_vectors(vectors).collect()) == wanted
    monkeypatch.setattr("loadcast.llm.embedding_dedup.BLOCK_VECTORS", 3)
    assert sorted(tuple(r) for r in near_duplicate_vectors(vectors).collect()) == wanted
    assert near_duplicate_vectors(vectors.limit(0)).count() == 0
