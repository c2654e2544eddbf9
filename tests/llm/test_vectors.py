"""Vector operators against brute force on small rows, odd ones included."""

import numpy as np

from keyflow.llm.components import connected_components
from keyflow.llm.vector_dedup import near_duplicate_vectors
from keyflow.llm.vector_search import nearest_vectors
from keyflow.llm.vectors import unit

SCHEMA = "vec_id long, embedding array<float>, label int"


def _vectors():
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(30, 16))
    rows = [centres[k % 30] + draw.normal(size=16) * 0.12 * (k % 4) for k in range(400)]
    return np.array(rows, np.float32)


ODD = [(1000, None, 1), (1001, [0.0] * 16, 1), (1002, [None] + [1.0] * 15, 1), (1003, [float("nan")] * 16, 1), (1004, [1.0, 2.0], 1)]


def test_near_duplicates_match_all_pairs(spark):
    rows, label = _vectors(), np.arange(400) % 30 % 3
    data = [(k, x.tolist(), int(label[k])) for k, x in enumerate(rows)] + ODD
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(data, SCHEMA)).collect()}
    near = unit(rows.astype(np.float64))
    linked = (near @ near.T >= 0.93) & (label[:, None] == label)
    part = np.arange(400)
    for _ in range(400):
        part = np.where(linked, part[None], 400).min(axis=1)
    assert len(found) == 405
    for k in range(400):
        assert (found[k].n_links, found[k].component_id) == (linked[k].sum() - 1, part[k])
    assert all(found[k].kept and found[k].n_links == 0 for k, _, _ in ODD)


def test_search_finds_nearest(spark):
    rows = _vectors()
    table = spark.createDataFrame([(k, x.tolist(), 0) for k, x in enumerate(rows)] + ODD, SCHEMA)
    found = nearest_vectors(table, table.where("vec_id % 10 = 0")).collect()
    near, hits = unit(rows.astype(np.float64)), 0
    for query in range(0, 400, 10):
        scores = near @ near[query]
        scores[query] = -2
        best = np.lexsort((np.arange(400), -scores))[:5]
        hits += len({r.vec_id for r in found if r.query_id == query} & set(best.tolist()))
    assert hits >= 0.9 * 200
    assert nearest_vectors(table.limit(0), table).count() == 0


def test_components_of_paths_stars_and_nothing(spark):
    path = [(k, k + 1) for k in range(100, 140)]
    star = [(7, k) for k in range(8, 30)] + [(3, 29), (50, 50), (None, 4)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(path + star, "a long, b long")).collect()}
    assert found == {**{k: 100 for k in range(101, 141)}, **{k: 3 for k in range(7, 30)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
