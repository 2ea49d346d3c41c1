"""Themed shelves: titles grouped by the likeness of their text vectors (spherical k-means on long tables).

Centres stay a table of one row per term, so neither the driver nor any task holds a vocabulary. Each step
places every title at once; only one number per shelf reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.neighbors import sparse_rows
from marquee.sources.tables import stored

#: A title moves only to a centre that is closer by more than rounding errors.
CLOSER = 1e-7


def distinct_vectors(weights: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Titles with the vector they have, named by its smallest title: (kind, id, vector), and the vectors:
    (kind, vector, titles, terms, values). Equal titles thus move as one."""
    keyed = weights.select(F.struct("kind", "id").alias("title"), "term", "weight")
    rows = stored(sparse_rows(keyed, key="title").select("id.kind", "id.id", "terms", "values"), "title-vectors")
    vectors = stored(rows.groupBy("kind", "terms", "values").agg(F.min("id").alias("vector"), F.count("id").alias("titles")), "vectors")
    return (rows.join(vectors, ["kind", "terms", "values"]).select("kind", "id", "vector"),
            vectors.select("kind", "vector", "titles", "terms", "values"))


def likeness_to_shelves(vectors: DataFrame, shelves: DataFrame, count: int) -> DataFrame:
    """Products of every vector with the sum of each shelf's vectors: (kind, vector, titles, shelf, products).

    Vectors move whole and are taken apart where they lie. The sums are stored first, so that they go to the
    vectors' entries unless the vocabulary is too large for that.
    """
    placed = vectors.join(shelves, ["kind", "vector"], "left").select(
        "kind", "vector", "titles", "shelf", F.explode(F.arrays_zip("terms", "values")).alias("e")).select(
        "kind", "vector", "titles", "shelf", F.col("e.terms").alias("term"), F.col("e.values").alias("weight"))
    sums = placed.groupBy("kind", "term").agg(F.array(*[
        F.sum(F.when(F.col("shelf") == s, F.col("titles") * F.col("weight")).otherwise(0.0)) for s in range(count)]).alias("sums"))
    sums = stored(sums, "shelf-sums")
    return placed.join(sums, ["kind", "term"]).groupBy("kind", "vector", "titles", "shelf").agg(
        F.array(*[F.sum(F.col("weight") * F.col("sums")[s]) for s in range(count)]).alias("products"))


def themed_shelves(weights: DataFrame, count: int = 10, unsettled: float = 0.03, max_steps: int = 100) -> DataFrame:
    """Sort the titles of each kind into ``count`` shelves: (kind, id, shelf, similarity to the shelf's centre).

    ``weights`` are unit vectors (kind, id, term, weight). Steps repeat until at most the share ``unsettled``
    of each kind's titles is closer to another shelf's centre. Equal vectors share a shelf, and no shelf is
    empty unless a kind has fewer different vectors than shelves.
    """
    titles, vectors = distinct_vectors(weights)
    seeds = Window.partitionBy("kind").orderBy(F.xxhash64("vector"), "vector")
    shelves = (vectors.select("kind", "vector").withColumn("shelf", F.row_number().over(seeds) - 1)
                      .where(F.col("shelf") < count))
    wanted = {(r.kind, r.shelf) for r in shelves.collect()}
    for _ in range(max_steps):
        scored = stored(likeness_to_shelves(vectors, shelves, count), "shelf-scores")
        # The squared length of a shelf's sum is the sum of its members' products with it.
        own = F.col("products")[F.col("shelf")]
        lengths = {(r.kind, r.shelf): r.square ** 0.5 for r in scored.where("shelf is not null").groupBy("kind", "shelf").agg(
            F.sum(F.col("titles") * own).alias("square")).collect()}
        if not lengths:
            break
        kinds = sorted({kind for kind, _ in lengths})
        # A shelf without titles is infinitely long, so that no title is like it.
        length = F.create_map(*[x for kind in kinds for x in (
            F.lit(kind), F.array(*[F.lit(lengths.get((kind, s), float("inf"))) for s in range(count)]))])[F.col("kind")]
        cosines = F.zip_with("products", length, lambda product, size: product / size)
        scored = scored.withColumn("cosines", cosines).withColumn("similarity", F.col("cosines")[F.col("shelf")])
        best = F.array_max("cosines")
        moves = F.col("shelf").isNull() | (best > F.col("similarity") + CLOSER)
        moving = scored.groupBy("kind").agg((F.sum(F.when(moves, F.col("titles")).otherwise(0)) / F.sum("titles")).alias("share")).collect()
        empty = sorted(wanted - set(lengths))
        if not empty and max(r.share for r in moving) <= unsettled:
            break
        target = F.when(moves, F.array_position("cosines", best).cast("int") - 1).otherwise(F.col("shelf"))
        for kind in {kind for kind, _ in empty}:
            # The titles that fit their shelves worst open the empty ones.
            free = [s for k, s in empty if k == kind]
            worst = scored.where(F.col("kind") == kind).orderBy("similarity", "vector").limit(len(free)).collect()
            for shelf, row in zip(free, worst):
                target = F.when((F.col("kind") == kind) & (F.col("vector") == row.vector), shelf).otherwise(target)
        shelves = scored.select("kind", "vector", target.alias("shelf"))
    else:
        raise RuntimeError(f"shelves did not settle in {max_steps} steps")
    if not wanted:
        return titles.select("kind", "id", F.lit(None).cast("int").alias("shelf"), F.lit(None).cast("double").alias("similarity"))
    return titles.join(scored, ["kind", "vector"]).select("kind", "id", F.col("shelf").cast("int"), "similarity")
