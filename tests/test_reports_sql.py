"""Every report that has a SQL statement of its result equals it, on clean and odd tables."""

import pytest

from marquee.plans import ( recommendations
                           )
from sqlcheck import assert_same


ALL_PAIRS = [(recommendations, n) for n in ["movie_neighbors", "series_neighbors", "euclidean_movie_neighbors",
                                            "map_at_k", "recommendation_coverage", "intra_list_similarity",
                                            "recommend_movies", "recommend_series", "recommend_from_fields",
                                            "enrich_recommendations"]]


@pytest.mark.parametrize("module,name", ALL_PAIRS, ids=[n for _, n in ALL_PAIRS])
def test_searches_equal_all_pairs_sql(spark, odd, module, name):
    assert_same(getattr(module, name)(spark, odd), odd, getattr(module, name.upper() + "_SQL"))
