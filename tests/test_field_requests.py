"""Recommendations from what requests say themselves."""

from marquee.plans import recommendations


def test_field_queries_read_text_and_counts(spark):
    titles = spark.createDataFrame([(7, "Known", "movie")], "id long, title string, showType string")
    # Requests made up for the test.
    rows = [(1, "known", "series", "['Drama', 'War']", None, None, None, "12.0", "n/a"),
            (2, "Unheard of", " MOVIE ", None, None, None, "Two friends", None, "Infinity"),
            (3, None, None, "[{'id': 'x', 'name': 'Crime'}]", "", "[]", "", "1e999", " 3 "),
            (4, "Known", "movie", "[]", None, "", " - ", "1", "1")]
    requests = spark.createDataFrame(rows, "request_id long, title string, show_type string, genres string, cast string, "
                                           "directors string, overview string, episode_count string, season_count string")
    found = {r.query_key: r for r in recommendations.field_queries(requests, titles).collect()}
    assert sorted(found) == [1, 2, 3]
    assert [found[i].kind for i in (1, 2, 3)] == ["movie", "movie", "series"]
    assert [found[i].exclude_id for i in (1, 2, 3)] == [7, None, None]
    assert [found[i].text.split() for i in (1, 2, 3)] == [["Drama", "War"], ["Two", "friends"], ["x", "Crime'}"]]
    assert [(found[i].episodeCount, found[i].seasonCount) for i in (1, 2, 3)] == [(12.0, None), (None, None), (None, 3.0)]


def test_described_requests_get_nine_titles_each(spark, odd):
    rows = recommendations.recommend_from_fields(spark, odd).toPandas()
    assert len(rows) and all(sorted(ranks) == list(range(1, 10)) for _, ranks in rows.groupby("request_id")["rank"])
    assert not rows.duplicated(["request_id", "id"]).any() and rows.title.notna().all()
