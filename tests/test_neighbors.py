"""Blocked exact search against a brute-force NumPy search, on vectors with odd rows."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marquee.operators import neighbors
from marquee.operators.neighbors import nearest_neighbors, nearest_others


def brute(qvecs, ivecs, k, metric, exclude):
    out = {}
    for qk, qv in qvecs.items():
        cands = []
        for iid, iv in ivecs.items():
            if iid == exclude.get(qk):
                continue
            dot = sum(qv.get(t, 0.0) * v for t, v in iv.items())
            qn, inn = np.sqrt(sum(v * v for v in qv.values())), np.sqrt(sum(v * v for v in iv.values()))
            if metric == "cosine":
                sim = dot / (qn * inn) if qn > 0 and inn > 0 else 0.0
                cands.append((-round(sim, 9), iid, sim))
            else:
                d = np.sqrt(max(qn * qn + inn * inn - 2 * dot, 0.0))
                cands.append((round(d, 9), iid, 1 - d))
        cands.sort()
        out[qk] = [(iid, sim) for _, iid, sim in cands[:k]]
    return out


def make(n, rng, vocab=30):
    vecs = {}
    for i in range(n):
        nnz = rng.integers(0, 6)
        terms = rng.choice(vocab, size=nnz, replace=False)
        vecs[1000 + i] = {f"t{t}": float(rng.normal()) for t in terms}
    vecs[1000] = {}                      # an empty vector
    vecs[1001] = dict(vecs[1002])        # an exact duplicate: ties broken by id
    return vecs


def to_df(spark, vecs, key):
    rows = [(k, list(v.keys()), list(v.values())) for k, v in vecs.items()]
    return spark.createDataFrame(rows, f"{key} long, terms array<string>, values array<double>")


@pytest.mark.parametrize("metric", ["cosine", "euclidean"])
@pytest.mark.parametrize("block_rows,least_rows", [(7, 9), (7, 1000), (1000, 1000)])
def test_matches_brute_force(spark, monkeypatch, metric, block_rows, least_rows):
    monkeypatch.setattr(neighbors, "LEAST_ROWS", least_rows)
    rng = np.random.default_rng(3)
    vecs = make(40, rng)
    q = to_df(spark, vecs, "query_key").withColumn("exclude_id", F.col("query_key"))
    ix = to_df(spark, vecs, "id")
    got = nearest_neighbors(q, ix, 9, metric, block_rows=block_rows).collect()
    want = brute(vecs, vecs, 9, metric, {k: k for k in vecs})
    by_q = {}
    for r in sorted(got, key=lambda r: (r["query_key"], r["rank"])):
        by_q.setdefault(r["query_key"], []).append((r["id"], r["similarity"]))
    assert set(by_q) == set(want)
    for qk, lst in want.items():
        assert [i for i, _ in by_q[qk]] == [i for i, _ in lst]
        assert np.allclose([s for _, s in by_q[qk]], [s for _, s in lst])
        assert qk not in [i for i, _ in by_q[qk]]


def test_short_catalog_pads_to_n_minus_one(spark):
    vecs = {1: {"a": 1.0}, 2: {"b": 1.0}, 3: {}}
    q = to_df(spark, vecs, "query_key").withColumn("exclude_id", F.col("query_key"))
    got = nearest_neighbors(q, to_df(spark, vecs, "id"), 9).collect()
    assert len(got) == 3 * 2


def test_dense_vectors(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.normal(size=4)]) for i in range(25)] + [(99, None)]
    q = spark.createDataFrame(rows, "query_key long, values array<double>").withColumn("exclude_id", F.col("query_key"))
    ix = spark.createDataFrame(rows, "id long, values array<double>")
    got = nearest_neighbors(q, ix, 3, dense=True, block_rows=6).collect()
    vecs = {i: {str(j): v for j, v in enumerate(vals or [])} for i, vals in rows}
    want = brute(vecs, vecs, 3, "cosine", {k: k for k in vecs})
    for qk, lst in want.items():
        mine = sorted([r for r in got if r["query_key"] == qk], key=lambda r: r["rank"])
        assert [r["id"] for r in mine] == [i for i, _ in lst]


def test_unknown_metric_is_rejected_before_work(spark):
    with pytest.raises(ValueError):
        nearest_neighbors(None, None, 3, "manhattan")


def test_groups_follow_tasks_until_memory_asks_for_more():
    assert neighbors.groups_per_side(0, 4000) == neighbors.groups_per_side(500, 4000) == 1
    assert neighbors.groups_per_side(1_000_000, 4000) == 64
    assert neighbors.groups_per_side(7_000_000, 4000) == 64
    assert neighbors.groups_per_side(14_000_000, 4000) == 107


@pytest.mark.parametrize("metric", neighbors.METRICS)
@pytest.mark.parametrize("lowest", [0.1, -1.0])
def test_short_forms_lose_no_neighbour(metric, lowest):
    """More terms than columns, several tiles, repeated and empty vectors: as all products in full."""
    rng = np.random.default_rng(7)
    n, terms, k = 3000, 900, 9
    full = np.where(rng.random((n, terms)) < np.linspace(0.3, 0.002, terms), rng.uniform(lowest, 1.0, (n, terms)), 0.0)
    full[5], full[6], full[2500:2520] = 0.0, 0.0, full[7]
    full /= np.maximum(np.sqrt((full * full).sum(axis=1, keepdims=True)), 1e-300)
    rows = pd.DataFrame({"id": np.arange(n), "terms": [np.flatnonzero(r) for r in full], "values": [r[r != 0] for r in full]})
    queries = rows.assign(query_key=rows["id"], exclude_id=rows["id"])[::10]
    found = neighbors._group_search(k, metric, 2000)(queries, rows.sample(frac=1, random_state=1))
    products = full[::10] @ full.T
    squares = (full * full).sum(axis=1)
    scores = products if metric == "cosine" else -np.sqrt(np.maximum(squares[::10, None] + squares - 2 * products, 0))
    scores = np.round(scores, 9)
    scores[np.arange(len(queries)), queries["id"]] = -np.inf
    want = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    found = found.sort_values(["query_key", "skey", "id"], ascending=[True, False, True])
    assert (found["id"].to_numpy().reshape(-1, k) == want).all()


def test_copies_of_a_vector_are_searched_once_per_place_in_a_list(spark, monkeypatch):
    """Only the first k + 1 ids of equal vectors can be in a list; the others are not sent to any task."""
    sizes = []
    monkeypatch.setattr(neighbors, "groups_per_side", lambda rows, tasks: sizes.append(rows) or 1)
    same = spark.range(500).select("id", F.array(F.lit("a")).alias("terms"), F.array(F.lit(1.0)).alias("values"))
    got = nearest_neighbors(same.select(F.col("id").alias("query_key"), F.col("id").alias("exclude_id"), "terms", "values"), same, 3)
    assert sizes == [4, 500]
    assert [r.id for r in got.where("query_key = 1").orderBy("rank").collect()] == [0, 2, 3]
    assert got.count() == 1500


@pytest.mark.parametrize("metric", neighbors.METRICS)
def test_rows_of_one_index_are_copied_once_per_group(spark, monkeypatch, metric):
    """Searching an index with its own rows sends each row to as many tasks as there are groups, and finds the same."""
    monkeypatch.setattr(neighbors, "groups_per_side", lambda rows, tasks: 4)
    search, sent = neighbors._group_search, spark.sparkContext.accumulator(0)
    vecs = make(60, np.random.default_rng(11))
    vecs |= {2000 + i: dict(vecs[1003]) for i in range(12)}
    ix = to_df(spark, vecs, "id")

    def counted(*args):
        one_way = search(*args)

        def run(q, index):
            sent.add(len(q))
            return one_way(q, index)
        return run

    monkeypatch.setattr(neighbors, "_group_search", counted)
    got = {}
    for r in nearest_others(ix, 5, metric, block_rows=7).orderBy("query_key", "rank").collect():
        got.setdefault(r.query_key, []).append(r.id)
    assert sent.value == 4 * len(vecs)
    assert got == {key: [i for i, _ in found] for key, found in brute(vecs, vecs, 5, metric, {k: k for k in vecs}).items()}


def test_dense_vectors_take_little_memory_before_the_search(monkeypatch):
    """Numbers, places and short forms of both sides, and few copies of them."""
    vectors = np.random.default_rng(13).standard_normal((20_000, 64))
    index = pd.DataFrame({"id": np.arange(len(vectors)), "values": list(vectors)})

    def searched(*_):
        raise InterruptedError

    monkeypatch.setattr(neighbors, "_add_rare", searched)
    tracemalloc.start()
    with pytest.raises(InterruptedError):
        neighbors._group_search(5, "cosine", 4096)(index.assign(query_key=index["id"], exclude_id=index["id"]), index)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 6.5 * vectors.nbytes


def test_dense_queries_may_be_longer_than_the_index():
    index = pd.DataFrame({"id": [1, 2], "values": [np.array([1.0, 0.0]), np.array([0.0, 1.0])]})
    queries = pd.DataFrame({"query_key": [7], "exclude_id": [neighbors.NO_ID], "values": [np.array([0.0, 3.0, 4.0])]})
    found = neighbors._group_search(1, "cosine", 10)(queries, index)
    assert found["id"].tolist() == [2] and found["similarity"].round(9).tolist() == [0.6]


def test_few_pairs_are_scored_in_full(monkeypatch):
    """The short products alone tell how near the nearest are; only pairs that can be among them are scored again."""
    rng, n, k = np.random.default_rng(11), 6000, 9
    rows = pd.DataFrame({"id": np.arange(n), "terms": [rng.choice(400, 20, replace=False) for _ in range(n)],
                         "values": list(rng.uniform(0.1, 1.0, (n, 20)))})
    scored, products = [], neighbors._products
    monkeypatch.setattr(neighbors, "_products", lambda *args: scored.append(len(args[-1])) or products(*args))
    queries = rows[:256].assign(query_key=rows["id"], exclude_id=rows["id"])
    assert len(neighbors._group_search(k, "cosine", neighbors.TILE_ROWS)(queries, rows)) == k * len(queries)
    assert sum(scored) < 4 * k * len(queries)


@pytest.mark.parametrize("lowest", [0.1, -1.0])
def test_a_mutual_search_finds_the_neighbours_of_both_sides(monkeypatch, lowest):
    """Both lists come from one set of products, and equal those of two searches; also with copies and empty vectors."""
    rng, n, k, made = np.random.default_rng(13), 3000, 9, []
    terms = [rng.choice(700, 12, replace=False) for _ in range(n)]
    values = list(rng.uniform(lowest, 1.0, (n, 12)))
    for i in range(40):
        terms[2 * i + 1500], values[2 * i + 1500] = terms[1], values[1]
        terms[2 * i + 300], values[2 * i + 300] = np.zeros(0, int), np.zeros(0)
    rows = pd.DataFrame({"id": np.arange(n), "terms": terms, "values": values})
    rows["listed"] = rows.groupby(rows["terms"].map(tuple)).cumcount() <= k
    rows["query_key"] = rows["exclude_id"] = rows["id"]
    sides = [rows[rows["id"] % 3 == 0], rows[rows["id"] % 3 > 0]]
    one_way = neighbors._group_search(k, "cosine", 700)
    want = pd.concat([one_way(q, ix[ix["listed"]]) for q, ix in (sides, sides[::-1])])
    matmul = np.matmul
    monkeypatch.setattr(neighbors.np, "matmul", lambda *args, **named: made.append(len(args[0]) * args[1].shape[1]) or matmul(*args, **named))
    found = neighbors._group_search(k, "cosine", 700, mutual=True)(pd.concat(sides), sides[1])
    assert sum(made) <= len(sides[0]) * len(sides[1])
    found, want = (x.sort_values(["query_key", "skey", "id"], ascending=[True, False, True]) for x in (found, want))
    # Lists of the whole index are compared: of a group's list, only what can stay in them counts.
    assert np.array_equal(found.groupby("query_key")["skey"].max(), want.groupby("query_key")["skey"].max())
    full = pd.concat([one_way(side, side[side["listed"]]) for side in sides])
    lists = [pd.concat([x, full]).sort_values(["query_key", "skey", "id"], ascending=[True, False, True]).groupby("query_key").head(k)
             for x in (found, want)]
    assert np.array_equal(lists[0][["query_key", "id"]], lists[1][["query_key", "id"]])
    assert np.allclose(lists[0]["similarity"], lists[1]["similarity"])


@pytest.mark.parametrize("index_rows,query_rows", [(70_000, 3_000), (70_000, 70_000), (4_000_000, 270_000), (5_000, 300_000)])
def test_a_search_moves_few_copies_of_the_larger_side(index_rows, query_rows):
    down, across = neighbors.grid(index_rows, query_rows, 24)
    assert index_rows * across + query_rows * down <= 5 * (index_rows + query_rows)
    assert down * across >= 12
