"""Shelves hold similar titles, equal titles stand together and no shelf is empty."""

from collections import defaultdict

import numpy as np
import pytest

from marquee.operators.shelves import themed_shelves
from marquee.plans import recommendations


def check_shelves(weights, placed, count=10):
    """Compute every centre from the shelves themselves and compare all titles with all centres."""
    vectors = defaultdict(dict)
    for r in weights:
        vectors[r.kind, r.id][r.term] = r.weight
    assert {(r.kind, r.id) for r in placed} == set(vectors) and len(placed) == len(vectors)
    for kind in {r.kind for r in placed}:
        rows = [r for r in placed if r.kind == kind]
        terms = {t: i for i, t in enumerate(sorted({t for r in rows for t in vectors[kind, r.id]}))}
        matrix = np.zeros((len(rows), len(terms)))
        for i, r in enumerate(rows):
            matrix[i, [terms[t] for t in vectors[kind, r.id]]] = list(vectors[kind, r.id].values())
        shelf = np.array([r.shelf for r in rows])
        different = {}
        for i, r in enumerate(rows):
            assert different.setdefault(tuple(sorted(vectors[kind, r.id].items())), r.shelf) == r.shelf
        assert set(shelf) == set(range(min(count, len(different))))
        centres = np.array([matrix[shelf == s].mean(axis=0) for s in sorted(set(shelf))])
        cosines = matrix @ (centres / np.linalg.norm(centres, axis=1, keepdims=True)).T
        own = cosines[np.arange(len(rows)), shelf]
        assert np.allclose(own, [r.similarity for r in rows], atol=1e-9)
        assert (cosines.max(axis=1) <= own + 1e-6).mean() >= 0.95


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_titles_stand_on_the_shelf_closest_to_them(spark, request, folder):
    root = request.getfixturevalue(folder)
    check_shelves(recommendations.tfidf_weights(spark, root).collect(), recommendations.themed_shelves(spark, root).collect())


def test_few_different_titles_and_none(spark):
    schema = "kind string, id long, term string, weight double"
    rows = [("movie", i, f"t{i % 4}", 1.0) for i in range(40)] + [("series", i, f"t{max(i, 9)}", 1.0) for i in range(20)]
    weights = spark.createDataFrame(rows, schema)
    placed = themed_shelves(weights).collect()
    check_shelves(weights.collect(), placed)
    assert themed_shelves(spark.createDataFrame([], schema)).collect() == []
