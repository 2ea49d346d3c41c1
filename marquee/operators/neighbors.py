"""Exact k-nearest-neighbour search over sparse or dense vectors, by blocks.

Queries and index rows are hashed into groups that form a grid; every pair of a query group and an
index group meets in one ``cogroup``. There all products are first formed in single precision: a
matrix product for the most frequent terms, to which lists of the rows that hold a term add the rare
ones. Only the few pairs that can still reach a query's best k are scored in full. A window over each
query then merges its candidates from all index groups.
No row pair is ever materialised as a Spark row. A row is copied once per group of the other side;
groups are as large as a task's memory allows, so that little is copied. Where the index is searched
with its own rows, two groups meet once and are searched both ways, which halves the copies and, for
cosine similarity, the products. Work grows
as ``queries x index``: that is the price of exact search. Terms are compared by 64-bit hashes.

Ordering: similarity rounded to 9 decimals descending, then id ascending (for Euclidean, distance
rounded to 9 decimals ascending, then id). Titles with zero similarity fill short lists, so every
query gets ``min(k, N - 1)`` results when it is itself in the index.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.sources.tables import stored

METRICS = ("cosine", "euclidean")
#: The most frequent terms, which are multiplied as a matrix.
COLUMNS = 128
#: Queries compared at a time, and vector entries multiplied at a time; both bound a task's memory.
QUERY_ROWS, ENTRIES = 128, 1 << 15
#: Neighbouring index rows that are looked at as one when a search begins.
RUN = 64
#: Rows of one side that a task holds at most on average, index rows of a tile, and rows that are not worth splitting.
GROUP_ROWS, TILE_ROWS, LEAST_ROWS = 131_072, 32_768, 1024
#: Stands for "exclude nothing"; no catalog id takes the smallest 64-bit value.
NO_ID = -(1 << 63)
RESULT_SCHEMA = "query_key long, id long, similarity double, skey double"


def check_metric(metric: str) -> str:
    if metric not in METRICS:
        raise ValueError(f"unsupported metric {metric!r}; use one of {METRICS}")
    return metric


def sparse_rows(vectors: DataFrame, key: str = "id", term: str = "term", value: str = "weight") -> DataFrame:
    """Long table ``(key, term, value)`` to one row per key with parallel term and value arrays.

    The arrays are ordered by term so equal vectors always build the same row.
    """
    grouped = vectors.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(F.col(term).alias("t"),
                                                                             F.col(value).alias("v")))).alias("_e"))
    return grouped.select(F.col(key).alias("id"), F.col("_e.t").alias("terms"), F.col("_e.v").alias("values"))


class _Vectors:
    """The vectors of one group as flat arrays: row number, term and value of every entry."""

    def __init__(self, rows: pd.DataFrame):
        lengths = np.fromiter(map(len, rows["values"]), np.int64, len(rows))
        self.ends = np.cumsum(lengths)
        self.starts = self.ends - lengths
        self.row = np.repeat(np.arange(len(rows), dtype=np.int32), lengths)
        self.value = np.concatenate([*rows["values"], np.zeros(0)]).astype(np.float64, copy=False)
        self.term = (np.concatenate([*rows["terms"], np.zeros(0, np.int64)]) if "terms" in rows
                     else np.arange(len(self.row), dtype=np.int32) - np.repeat(self.starts.astype(np.int32), lengths))
        self.squares = np.bincount(self.row, self.value * self.value, len(rows))
        # A vector with a missing number is like nothing, as an empty one.
        broken = ~np.isfinite(self.squares)
        self.squares[broken] = 0.0
        if broken.any():
            self.value = np.where(broken[self.row], 0.0, self.value)

    def keep(self, entries: np.ndarray, term: np.ndarray) -> None:
        """Keep some of the entries, under other term numbers."""
        self.row, self.value, self.term = self.row[entries], self.value[entries], term[entries]
        self.starts, self.ends = (np.searchsorted(self.row, np.arange(len(self.squares)), side) for side in ("left", "right"))

    def frequent(self, start: int, stop: int, width: int, scale: np.ndarray) -> np.ndarray:
        """The first ``width`` terms of the rows from ``start`` to ``stop`` as a matrix, multiplied by ``scale``."""
        part = np.arange(self.starts[start], self.ends[stop - 1])
        part = part[self.term[part] < width]
        row = self.row[part].astype(np.int64)
        return np.bincount((row - start) * width + self.term[part], self.value[part] * scale[row],
                           (stop - start) * width).reshape(-1, width).astype(np.float32)

    def rare(self, start: int, stop: int, width: int, scale: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Term, row from ``start`` and scaled value of all other entries of these rows."""
        part = np.arange(self.starts[start], self.ends[stop - 1])
        part = part[self.term[part] >= width]
        return self.term[part], self.row[part].astype(np.int64) - start, (self.value[part] * scale[self.row[part]]).astype(np.float32)


def _by_term(entries: tuple, terms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries ordered by term: where each of the terms begins, rows and values."""
    term, rows, values = entries
    order = np.argsort(term.astype(np.uint16) if terms <= 1 << 16 else term, kind="stable")
    return np.append(0, np.cumsum(np.bincount(term, minlength=terms))), rows[order], values[order]


def _add_rare(products: np.ndarray, queries: tuple, index: tuple) -> None:
    """Add to a matrix of products what the rare terms of its queries and index rows give.

    One query after the other, so that the row of the matrix that is added to stays near the processor.
    """
    (term, i, value), (begins, rows, values) = queries, index
    first, last = begins[term], begins[term + 1]
    ends = np.searchsorted(i, np.arange(len(products)), "right").tolist()
    spans = list(map(slice, first.tolist(), last.tolist()))
    for line, start, stop in zip(products, [0, *ends], ends):
        if start < stop:
            held = spans[start:stop]
            np.add.at(line, np.concatenate([rows[span] for span in held]),
                      np.concatenate([values[span] for span in held]) * np.repeat(value[start:stop], last[start:stop] - first[start:stop]))


def _products(table: np.ndarray, place: np.ndarray, index: _Vectors, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Dot products of query ``i`` and index row ``j`` for each pair; ``table`` holds the queries, ``place`` a term's column."""
    out, some = np.zeros(len(i)), np.flatnonzero(index.ends[j] > index.starts[j])
    i, j = i[some] * table.shape[1], j[some]
    lengths = index.ends[j] - index.starts[j]
    cuts = np.flatnonzero(np.diff(np.cumsum(lengths) // ENTRIES)) + 1
    for start, stop in zip([0, *cuts], [*cuts, len(i)]):
        if start < stop:
            n = lengths[start:stop]
            first = np.cumsum(n) - n
            entry = np.arange(n.sum()) + np.repeat(index.starts[j[start:stop]] - first, n)
            cell = place.take(index.term.take(entry)) + np.repeat(i[start:stop], n)
            out[some[start:stop]] = np.add.reduceat(table.take(cell) * index.value.take(entry), first)
    return out


def _best_k(k: int, group: np.ndarray, place: np.ndarray, skey: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of some scored pairs are among the best k of their group, and at which rank; ties go to the lower place."""
    order = np.lexsort((place, -skey, group))
    rank = np.arange(len(group)) - np.searchsorted(group[order], group[order])
    return order[rank < k], rank[rank < k]


class _Lists:
    """The best k queries of every index row, for a search that goes both ways."""

    def __init__(self, k: int, rows: int):
        self.k, self.place = k, np.full((rows, k), -1)
        self.similarity, self.skey, self.new = np.zeros((rows, k)), np.full((rows, k), -np.inf), []

    def add(self, place: np.ndarray, row: np.ndarray, similarity: np.ndarray, skey: np.ndarray) -> None:
        """Note scored pairs of higher places than before; they count from the next ``merge`` on."""
        better = skey > self.skey[row, -1]
        self.new.append((row[better], place[better], similarity[better], skey[better]))

    def merge(self) -> np.ndarray:
        """Take in the pairs noted; returns the rows that changed."""
        row, place, similarity, skey = map(np.concatenate, zip(*self.new))
        changed, self.new = np.unique(row), []
        held = self.place[changed].ravel() >= 0
        row = np.append(np.repeat(changed, self.k)[held], row)
        place, similarity, skey = (np.append(old[changed].ravel()[held], new) for old, new in (
            (self.place, place), (self.similarity, similarity), (self.skey, skey)))
        kept, rank = _best_k(self.k, row, place, skey)
        for table, values in ((self.place, place), (self.similarity, similarity), (self.skey, skey)):
            table[row[kept], rank] = values[kept]
        return changed


def _group_search(k: int, metric: str, tile_rows: int, mutual: bool = False):
    """Each query's best k in a pair of groups.

    A ``mutual`` search (cosine only) answers for two groups of one index at once: its queries are the rows of both,
    those of the second last, and the lists of either side come from the same products. Only rows ``listed`` can be
    found. The others still tell how near the nearest are, as each has k + 1 equal rows that are listed in some group.
    """
    cosine = metric == "cosine"

    def search(q: pd.DataFrame, ix: pd.DataFrame) -> pd.DataFrame:
        if len(q) == 0 or len(ix) == 0:
            return pd.DataFrame({"query_key": [], "id": [], "similarity": [], "skey": []})
        if mutual:
            q, ix = (side.sort_values(["listed", "id"], ascending=[False, True]) for side in (q[:len(q) - len(ix)], ix))
            findable, findable_queries = int(ix["listed"].sum()), int(q["listed"].sum())
        else:
            ix = ix.sort_values("id", kind="stable")
            findable, findable_queries = len(ix), len(q)
        ids, keys, excluded = ix["id"].to_numpy(np.int64), q["query_key"].to_numpy(np.int64), q["exclude_id"].to_numpy(np.int64)
        queries, index = _Vectors(q), _Vectors(ix)
        if sparse := "terms" in ix:
            numbers, terms = pd.factorize(index.term)
            # Terms are numbered by how many rows hold them.
            rank = np.empty(len(terms), np.int32)
            rank[np.argsort(-np.bincount(numbers, minlength=len(terms)), kind="stable")] = np.arange(len(terms), dtype=np.int32)
            index.term = rank[numbers]
            at = pd.Index(terms).get_indexer(queries.term)
            queries.keep(np.flatnonzero(at >= 0), np.append(rank, np.int32(0))[at])
            del numbers, at
        else:
            # A dense vector keeps all its columns as they are.
            terms = np.arange(index.term.max(initial=-1) + 1)
            if queries.term.max(initial=-1) >= len(terms):
                queries.keep(np.flatnonzero(queries.term < len(terms)), queries.term)
        width = max(1, len(terms) if not sparse else min(len(terms), COLUMNS))
        qlen, ilen = np.sqrt(queries.squares), np.sqrt(index.squares)

        def scale(length):
            return np.divide(1.0, length, out=np.zeros(len(length)), where=length > 0) if cosine else np.ones(len(length))

        qscale, iscale = scale(qlen), scale(ilen)
        # The first rows fill every list, the others are searched tile by tile.
        head = min(k + 1, findable)
        tiles = [(start, min(start + tile_rows, len(ix))) for start in range(head, len(ix), tile_rows)]
        matrices = [index.frequent(*tile, width, iscale) for tile in tiles]
        holders = [_by_term(index.rare(*tile, width, iscale), len(terms)) for tile in tiles]
        half = np.float32(0) if cosine else (index.squares / 2).astype(np.float32)
        # Bounds on the rounding of single-precision sums; with no value below 0 it is relative, so that 0 stays 0.
        rounding = (width + (queries.ends - queries.starts).max() + 8) * 2.0 ** -23
        signed = not cosine or min(queries.value.min(initial=0), index.value.min(initial=0)) < 0
        slack = 1.0 if cosine else qlen * ilen.max() + index.squares.max()

        def least_product(skey, rows):
            """What a product must exceed for a pair to come before one of rounded score ``skey``."""
            if cosine:
                return skey - rounding if signed else np.maximum(skey, 0.0) * (1 - rounding)
            return (queries.squares[rows] - (1e-9 - skey) ** 2) / 2 - rounding * slack[rows]

        def least_score(product, rows):
            """The score that a pair of this single-precision product has at least."""
            if cosine:
                return product - rounding if signed else product * (1 - rounding)
            return -np.sqrt(np.maximum(queries.squares[rows] - 2 * (product - rounding * slack[rows]), 0.0))

        place, parts = np.zeros(len(terms), np.int64), []
        # One piece of memory for all products, and one for what is looked at further.
        room = np.empty(QUERY_ROWS * min(tile_rows, len(ix)), np.float32)
        chosen = np.empty(len(room), bool)
        if mutual:
            lists, row_least = _Lists(k, len(ix)), np.full(len(ix), -np.inf)
        due = 0
        for first in range(0, len(q), QUERY_ROWS):
            rows = np.arange(first, min(first + QUERY_ROWS, len(q)))
            entries = slice(queries.starts[rows[0]], queries.ends[rows[-1]])
            own, mine = np.unique(queries.term[entries], return_inverse=True)
            place[own] = np.arange(1, len(own) + 1)
            table = np.bincount((queries.row[entries] - first) * (len(own) + 1) + mine + 1, queries.value[entries],
                                len(rows) * (len(own) + 1)).reshape(len(rows), -1)
            frequent = queries.frequent(first, rows[-1] + 1, width, qscale)
            rare = queries.rare(first, rows[-1] + 1, width, qscale)

            def scored(i, j):
                """Query, index row, similarity and rounded score of the pairs that are allowed."""
                allowed = ids[j] != excluded[rows[i]]
                i, j = i[allowed], j[allowed]
                dots = _products(table, place, index, i, j)
                if cosine:
                    lengths = qlen[rows[i]] * ilen[j]
                    similarity = np.divide(dots, lengths, out=np.zeros(len(i)), where=lengths > 0)
                    return i, j, similarity, np.round(similarity, 9)
                distance = np.sqrt(np.maximum(queries.squares[rows[i]] + index.squares[j] - 2.0 * dots, 0.0))
                return i, j, 1.0 - distance, -np.round(distance, 9)

            def best_k(i, j, similarity, skey):
                """The best k of each query, and the score of its k-th."""
                kept, rank = _best_k(k, i, j, skey)
                last, kth = kept[rank == k - 1], np.full(len(rows), -np.inf)
                kth[i[last]] = skey[last]
                return (i[kept], j[kept], similarity[kept], skey[kept]), kth

            def both_lists(i, j, similarity, skey, from_row=0):
                """Note scored pairs for their index rows; returns those that count for the queries."""
                if mutual:
                    found = (rows[i] < findable_queries) & (rows[i] >= from_row)
                    lists.add(rows[i[found]], j[found], similarity[found], skey[found])
                    found = j < findable
                    i, j, similarity, skey = i[found], j[found], similarity[found], skey[found]
                return i, j, similarity, skey

            def merge_lists():
                changed = lists.merge()
                row_least[changed] = least_product(lists.skey[changed, -1], changed)

            # Ids ascend, so later rows with an equal score don't count.
            best, kth = best_k(*both_lists(*scored(np.repeat(np.arange(len(rows)), head), np.tile(np.arange(head), len(rows)))))
            filled = 0
            if mutual and first == 0:
                filled = min(k, findable_queries, len(rows))
                both_lists(*scored(np.repeat(np.arange(filled), len(ix) - head), np.tile(np.arange(head, len(ix)), filled)))
                merge_lists()
            for (start, stop), matrix, held in zip(tiles, matrices, holders):
                if start >= findable and first >= findable_queries:
                    break
                shape = len(rows), stop - start
                products = np.matmul(frequent, matrix.T, out=room[:shape[0] * shape[1]].reshape(shape))
                _add_rare(products, rare, held)
                if not cosine:
                    products -= half[start:stop]
                runs = products.shape[1] // RUN
                if start == head and runs > k:
                    # The best of k + 1 runs, one of which may be excluded, tell what the k-th score is at least.
                    heights = products[:, :runs * RUN].reshape(len(rows), RUN, runs).max(axis=1)
                    seen = np.partition(heights, runs - k - 1, axis=1)[:, runs - k - 1].astype(np.float64)
                    needed = np.maximum(kth, least_score(seen, rows) - 2e-9)
                else:
                    needed = kth
                with np.errstate(invalid="ignore"):
                    least = np.where(np.isfinite(needed), least_product(needed, rows), -np.inf)
                above = np.greater(products, least.astype(np.float32)[:, None], out=chosen[:products.size].reshape(shape))
                if mutual:
                    row_needed = row_least[start:stop]
                    if first == 0 and len(rows) > k:
                        seen = np.partition(products, len(rows) - k, axis=0)[len(rows) - k]
                        row_needed = np.maximum(row_needed, least_product(least_score(seen.astype(np.float64), None) - 2e-9, None))
                    above |= products > row_needed.astype(np.float32)
                i, j = np.divmod(np.flatnonzero(above), shape[1])
                if mutual:
                    found = (start + j < findable) | (rows[i] < findable_queries)
                    i, j = i[found], j[found]
                if len(i):
                    best, kth = best_k(*map(np.concatenate, zip(best, both_lists(*scored(i, start + j), filled))))
            if mutual and (first >= due or first + QUERY_ROWS >= len(q)):
                # What lists must exceed changes ever more slowly.
                merge_lists()
                due = first * 5 // 4
            place[own] = 0
            i, j, similarity, skey = best
            parts.append(pd.DataFrame({"query_key": keys[rows[i]], "id": ids[j], "similarity": similarity, "skey": skey}))
        if mutual:
            row, rank = np.nonzero(lists.place >= 0)
            parts.append(pd.DataFrame({"query_key": ids[row], "id": keys[lists.place[row, rank]],
                                       "similarity": lists.similarity[row, rank], "skey": lists.skey[row, rank]}))
        return pd.concat(parts)
    return search


def groups_per_side(rows: int, tasks: float) -> int:
    """Groups that one side of the search is cut into, for about ``tasks`` pairs of groups.

    More only where groups would pass GROUP_ROWS, fewer where they would fall under LEAST_ROWS.
    """
    return max(1, math.ceil(rows / GROUP_ROWS), min(math.ceil(math.sqrt(tasks)), math.ceil(rows / LEAST_ROWS)))


def grid(index_rows: int, query_rows: int, tasks: int) -> tuple[int, int]:
    """Groups of the index and of the queries, for about ``tasks`` pairs of groups.

    Every row is copied once per group of the other side, so the larger side is cut into more groups: few
    queries go to all parts of an index that is itself moved once.
    """
    wanted = min(max(1.0, math.sqrt(tasks * query_rows / max(1, index_rows))), tasks)
    down = groups_per_side(index_rows, (tasks / wanted) ** 2)
    return down, groups_per_side(query_rows, (tasks / down) ** 2)


def _numbers(dense: bool) -> list:
    """The columns of a vector as tasks compare them."""
    vector = [F.coalesce("values", F.array().cast("array<double>")).alias("values")]
    if not dense:
        vector.append(F.coalesce(F.transform("terms", lambda t: F.xxhash64(t)), F.array().cast("array<long>")).alias("terms"))
    return vector


def _listable(index: DataFrame, k: int, dense: bool) -> DataFrame:
    """Index rows with ``listed``: whether a list of k can hold the row.

    Of rows with one vector, it can only hold the first k + 1 ids, one of them excluded. Vectors with more
    are few as a rule; the others are not moved to find them.
    """
    index = index.select("id", *_numbers(dense)).withColumn("_alike", F.xxhash64(*(["values"] if dense else ["terms", "values"])))
    place = F.dense_rank().over(Window.partitionBy("_alike").orderBy("id"))
    last = stored(index.select("_alike", "id").distinct().withColumn("_place", place).filter(F.col("_place") == k + 1)
                       .select("_alike", F.col("id").alias("_last")), "search-copies")
    return index.join(last, on="_alike", how="left").withColumn(
        "listed", F.col("_last").isNull() | (F.col("id") <= F.col("_last"))).drop("_alike", "_last")


def _ranked(candidates: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("query_key").orderBy(F.desc("skey"), F.asc("id"))
    ranked = candidates.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("query_key", F.col("rank").cast("int"), "id", "similarity",
                         (F.lit(1.0) - F.col("similarity")).alias("distance"))


def nearest_others(index: DataFrame, k: int = 10, metric: str = "cosine", block_rows: int = TILE_ROWS) -> DataFrame:
    """Exact top-k other rows for every index row; columns as those of ``nearest_neighbors``."""
    one_way = _group_search(k, check_metric(metric), block_rows)
    mutual = _group_search(k, metric, block_rows, True) if metric == "cosine" and k <= QUERY_ROWS else None
    rows = stored(_listable(index, k, dense=False), "search-rows")
    groups = groups_per_side(rows.count(), 4 * index.sparkSession.sparkContext.defaultParallelism)
    own = F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")
    # A group goes to its own pair once, and to one pair with each other group.
    firsts = rows.withColumn("qb", own).withColumn("ib", F.explode(F.sequence("qb", F.lit(groups - 1))))
    seconds = rows.withColumn("ib", own).withColumn("qb", F.explode(F.filter(F.sequence(F.lit(0), "ib"), lambda g: g < F.col("ib"))))

    def both_ways(key: tuple, first: pd.DataFrame, second: pd.DataFrame) -> pd.DataFrame:
        if mutual and key[0] != key[1] and len(first) and len(second):
            first, second = (side.assign(query_key=side["id"], exclude_id=side["id"]) for side in (first, second))
            return mutual(pd.concat([first, second]), second)
        ways = [(first, first)] if key[0] == key[1] else [(first, second), (second, first)]
        return pd.concat([one_way(q.assign(query_key=q["id"], exclude_id=q["id"]), ix[ix["listed"]]) for q, ix in ways])

    partitions = 2 * groups * (groups + 1)
    pairs = [side.repartition(partitions, "qb", "ib").groupBy("qb", "ib") for side in (firsts, seconds)]
    return _ranked(pairs[0].cogroup(pairs[1]).applyInPandas(both_ways, RESULT_SCHEMA), k)


def nearest_neighbors(queries: DataFrame, index: DataFrame, k: int = 10, metric: str = "cosine",
                      block_rows: int = TILE_ROWS, dense: bool = False) -> DataFrame:
    """Exact top-k index rows for every query.

    ``queries``: ``query_key`` (long), ``exclude_id`` (long or null, an index id the query must not
    return, such as itself) and the vector (``terms``/``values`` arrays, or ``values`` alone when
    ``dense``). ``index``: ``id`` and the vector. ``block_rows`` are the index rows of a tile. Returns
    ``(query_key, rank, id, similarity, distance)`` with ranks 1..k.
    """
    check_metric(metric)
    spark = queries.sparkSession
    queries = stored(queries.select("query_key", F.coalesce(F.col("exclude_id").cast("long"), F.lit(NO_ID)).alias("exclude_id"),
                                    *_numbers(dense)), "search-queries")
    index = stored(_listable(index, k, dense).filter("listed").drop("listed"), "search-index")
    down, across = grid(index.count(), queries.count(), 2 * spark.sparkContext.defaultParallelism)
    q = (queries.withColumn("qb", F.pmod(F.xxhash64("query_key"), F.lit(across)).cast("int"))
                .withColumn("ib", F.explode(F.sequence(F.lit(0), F.lit(down - 1)))))
    ix = (index.withColumn("ib", F.pmod(F.xxhash64("id"), F.lit(down)).cast("int"))
               .withColumn("qb", F.explode(F.sequence(F.lit(0), F.lit(across - 1)))))
    # More partitions than pairs of groups, so that few pairs share one.
    partitions = 3 * across * down
    q = q.repartition(partitions, "qb", "ib")
    ix = ix.repartition(partitions, "qb", "ib")
    cands = (q.groupBy("qb", "ib").cogroup(ix.groupBy("qb", "ib"))
              .applyInPandas(_group_search(k, metric, block_rows), RESULT_SCHEMA))
    return _ranked(cands, k)
