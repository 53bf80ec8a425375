"""Vector search against the exact neighbours."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.llm import vector_search as search

SCHEMA = "vec_id long, embedding array<float>, label int, list int, part int, score string"


def rows_of(vectors, first: int = 0) -> list[tuple]:
    return [(first + i, v if v is None else [None if x is None else float(x) for x in v], 1, 2, 3, "x")
            for i, v in enumerate(vectors)]


def exact(rows: list[tuple], k: int) -> dict[int, list[tuple[int, float]]]:
    usable = {r[0]: np.array(r[1], np.float32).astype(float) for r in rows
              if r[0] is not None and r[1] and all(x is not None and math.isfinite(x) for x in r[1]) and any(r[1])}
    ids = np.array(sorted(usable))
    matrix = np.array([usable[i] for i in ids])
    found = {}
    for i in ids[ids % 20 == 0]:
        scores = (matrix * usable[i]).sum(axis=1)
        others = [(int(j), s) for j, s in zip(ids, scores) if j != i]
        found[int(i)] = sorted(others, key=lambda o: (-o[1], o[0]))[:k]
    return found


def searched(spark, rows, k: int = 20) -> dict[int, list[tuple[int, float]]]:
    frame = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found: dict = {}
    for r in sorted(search.nearest(frame, F.col("vec_id") % 20 == 0, k).collect()):
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(found[r["query_id"]])
    return found


@pytest.mark.parametrize("kind", ["even", "clustered", "scaled"])
def test_most_neighbours_are_found_and_scores_are_exact(spark, monkeypatch, kind):
    monkeypatch.setattr(search, "SAMPLE", 2000)
    monkeypatch.setattr(search, "BLOCK_QUERIES", 150)
    random = np.random.default_rng(3)
    vectors = random.standard_normal((6000, 40))
    if kind == "clustered":
        vectors = vectors * 0.3 + random.standard_normal((30, 40))[random.integers(0, 30, 6000)]
    if kind == "scaled":
        vectors *= random.lognormal(0, 1, (6000, 1))
    rows = rows_of(vectors)
    found, truth = searched(spark, rows), exact(rows, 20)
    assert found.keys() == truth.keys()
    hits = [len({i for i, _ in found[q]} & {i for i, _ in truth[q]}) / 20 for q in truth]
    assert np.mean(hits) >= 0.9
    true_scores = {(q, i): s for q in truth for i, s in truth[q]}
    assert all(math.isclose(s, true_scores[q, i], rel_tol=1e-12)
               for q in found for i, s in found[q] if (q, i) in true_scores)


def test_copies_rank_by_key_and_odd_rows_take_no_part(spark):
    random = np.random.default_rng(4)
    vectors = random.standard_normal((60, 5)).tolist()
    vectors += [vectors[7]] * 90 + [None, [], [0.0] * 5, [1, None, 2, 3, 4], [1, float("nan"), 2, 3, 4],
                                    [float("inf"), 1, 2, 3, 4], [1.0, 2.0]]
    rows = rows_of(vectors)
    found = searched(spark, [*rows, *rows[:30], (None, vectors[0], 1, 2, 3, "x")])
    assert found == {q: near for q, near in exact(rows[:-1], 20).items()}


def test_few_rows_and_none(spark):
    one = rows_of([[1.0, 2.0]])
    assert searched(spark, []) == {} and searched(spark, one) == {}
    two = [*one, *rows_of([[3.0, 1.0]], first=1)]
    assert searched(spark, two) == {0: [(1, 5.0)]}
