import numpy as np
from pyspark.sql import functions as F

from martcraft.llm import vector_search
from martcraft.llm.vector_search import cells_by_distance, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>"


def search(spark, rows, **options):
    found = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, **options).collect()
    out = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    return out


def exact(rows, neighbours=20):
    ids, data = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.float32).astype(float)
    out = {}
    for i, query in zip(ids, data):
        if i % 20 == 0:
            order = sorted((-float(np.dot(query, v)), int(j)) for j, v in zip(ids, data) if j != i)
            out[int(i)] = [j for _, j in order[:neighbours]]
    return out


def test_recall_against_brute_force(spark):
    draw = np.random.default_rng(1)
    centers = draw.normal(size=(12, 32))
    rows = [(i, (centers[i % 12] + draw.normal(size=32)).tolist()) for i in range(3000)]
    found, true = search(spark, rows), exact(rows)
    assert found.keys() == true.keys()
    assert np.mean([len({v for v, _ in found[q]} & set(true[q])) / 20 for q in true]) >= 0.9


def test_full_visit_is_exact_and_ties_take_smaller_ids(spark):
    rows = [(i, [1.0, float(i % 3), 0.5, 1.0]) for i in range(200)]
    found = search(spark, rows, visited=1.0)
    assert {q: [v for v, _ in found[q]] for q in found} == exact(rows)


def test_blocks_of_a_large_cell_stay_apart(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 4)
    draw = np.random.default_rng(3)
    rows = [(i, draw.normal(size=8).tolist()) for i in range(200)]
    found = search(spark, rows, visited=1.0, k=2)
    assert {q: [v for v, _ in found[q]] for q in found} == exact(rows)


def test_small_tables_give_all_neighbours_they_have(spark):
    draw = np.random.default_rng(2)
    for size in (12, 25):
        rows = [(i, draw.normal(size=8).tolist()) for i in range(size)]
        assert {len(found) for found in search(spark, rows).values()} == {min(20, size - 1)}


def test_unusable_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, None), (3, [0.0, 0.0]), (4, [None, 1.0]), (5, [float("nan"), 1.0]),
            (6, [float("inf"), 1.0]), (7, []), (8, [1.0, 2.0, 3.0]), (20, None)]
    assert search(spark, rows) == {0: [(1, 0.5)]}
    assert search(spark, []) == {} and search(spark, [(0, None)]) == {}


def test_cells_come_by_summed_distance():
    first, second = np.array([3.0, 1.0, 2.0]), np.array([0.5, 0.1, 9.0])
    cells = cells_by_distance(first, second, np.ones((3, 3), int), 9)
    sums = [first[c // 3] + second[c % 3] for c in cells]
    assert sorted(cells) == list(range(9)) and sums == sorted(sums)
