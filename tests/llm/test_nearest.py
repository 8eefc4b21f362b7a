import numpy as np

from shopflow.llm import nearest


def exact(vectors, query, k):
    scores = [(-float((np.array(v, dtype=float) * np.array(vectors[query], dtype=float)).sum()), i)
              for i, v in vectors.items() if i != query]
    return [(i, -s) for s, i in sorted(scores)[:k]]


def found(table, step, k):
    out = {}
    for r in sorted(nearest.nearest(table, lambda i: i % step == 0, k).collect(), key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append((r["id"], r["score"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


def test_recall_over_many_windows(spark, monkeypatch):
    monkeypatch.setattr(nearest, "WINDOW_ROWS", 100)
    monkeypatch.setattr(nearest, "QUERY_WINDOWS", 4)
    rng = np.random.default_rng(2)
    table = rng.normal(size=(3_000, 24)) * rng.uniform(0.5, 2, size=(3_000, 1))
    vectors = {i: [float(x) for x in v] for i, v in enumerate(table)}
    got = found(spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>"), 20, 10)
    assert len(got) == 150 and all(len(v) == 10 for v in got.values())
    recall = np.mean([len({i for i, _ in v} & {i for i, _ in exact(vectors, q, 10)}) / 10 for q, v in got.items()])
    assert recall >= 0.9
    assert all(abs(s - np.dot(table[q], table[i])) < 1e-9 for q, v in got.items() for i, s in v)


def test_recall_with_widely_spread_lengths(spark, monkeypatch):
    monkeypatch.setattr(nearest, "WINDOW_ROWS", 60)
    monkeypatch.setattr(nearest, "QUERY_WINDOWS", 16)
    rng = np.random.default_rng(1)
    table = rng.normal(size=(3_000, 64))
    table *= np.exp(rng.normal(size=(3_000, 1))) / np.linalg.norm(table, axis=1, keepdims=True)
    vectors = {i: [float(x) for x in v] for i, v in enumerate(table)}
    got = found(spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>"), 20, 20)
    assert np.mean([len({i for i, _ in v} & {i for i, _ in exact(vectors, q, 20)}) / 20 for q, v in got.items()]) >= 0.97


def test_ties_and_vectors_that_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = {i: [1.0, 0.0] for i in range(60)} | {60: [0.0, 1.0], 61: [2.0, 0.0]}
    odd = [(62, None), (63, [0.0, 0.0]), (64, [nan, 1.0]), (65, [inf, 1.0]), (66, [None, 1.0]), (67, [1.0]), (80, [0.0, -0.0])]
    table = spark.createDataFrame([*rows.items(), *odd, (None, [1.0, 1.0])], "vec_id long, embedding array<double>")
    got = found(table, 20, 5)
    assert got == {q: exact(rows, q, 5) for q in (0, 20, 40, 60)}
    assert found(table.limit(0), 20, 5) == {} and found(table.where("vec_id = 20"), 20, 5) == {}


def test_repeated_rows_count_once(spark):
    rows = {i: [1.0, 0.0] for i in range(30)} | {40: [0.0, 1.0]}
    table = spark.createDataFrame([*rows.items(), *[(1, rows[1])] * 30], "vec_id long, embedding array<double>")
    assert found(table, 20, 5) == {q: exact(rows, q, 5) for q in (0, 20, 40)}
