"""Near pairs of 64-bit fingerprints by anchor points of a covering code.

A fingerprint is cut into parts, so that fingerprints within ``distance`` bits differ in one part
by at most ``distance // parts`` bits. In each part the anchors are the words of a covering code: a
Hamming code of 15 bits, which has a word within one bit of every value, beside the remaining bits
as they are. A fingerprint's home is its nearest anchor. It also visits every anchor within the
covering radius plus the distance left to the part, so each near pair meets at the home of either.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import Scratch

CODE_BITS, CODE_RADIUS = 15, 1
#: Homes of one anchor that one task holds; more are dealt to several cells.
CELL_HOMES = 20_000
#: Rows of one anchor that a task holds before it links them and keeps the homes alone.
HELD_ROWS = 100_000
#: Up to this many comparisons, an anchor's pairs are laid out together with those of other anchors.
SMALL_ANCHOR = 2_048


def _flips(bits: int, most: int) -> list[tuple[int, int]]:
    """All masks of up to ``most`` of ``bits`` bits, with their number of bits."""
    return [(sum(1 << i for i in chosen), n) for n in range(most + 1) for chosen in combinations(range(bits), n)]


class AnchorCode:
    """Anchors of every part of a 64-bit fingerprint for one distance."""

    def __init__(self, distance: int, parts: int):
        left, cuts = distance // parts, [64 * i // parts for i in range(parts + 1)]
        if min(np.diff(cuts)) < CODE_BITS:
            raise ValueError("each part needs at least 15 bits")
        self.places = [(start, end - start) for start, end in zip(cuts, cuts[1:])]
        values = np.arange(1 << CODE_BITS)
        self.syndrome = np.zeros(len(values), np.int64)
        for bit in range(CODE_BITS):
            self.syndrome ^= np.where(values >> bit & 1, bit + 1, 0)
        self.masks = []
        for _, width in self.places:
            rows: list[list[tuple[int, int]]] = [[] for _ in range(CODE_BITS + 1)]
            for code, far in _flips(CODE_BITS, CODE_RADIUS + left):
                for rest, further in _flips(width - CODE_BITS, left):
                    if far + further <= CODE_RADIUS + left:
                        rows[int(self.syndrome[code])].append((far + 2 * further, code | rest << CODE_BITS))
            masks = np.full((len(rows), max(map(len, rows))), -1, np.int64)
            for row, found in zip(masks, rows):
                row[:len(found)] = [mask for _, mask in sorted(found)]  # the nearest anchor, home, comes first
            self.masks.append(masks)

    def visits(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every (anchor, fingerprint, whether it is at home there)."""
        found = []
        for number, ((start, width), masks) in enumerate(zip(self.places, self.masks)):
            value = prints.view(np.uint64) >> np.uint64(start) & np.uint64((1 << width) - 1)
            value = value.astype(np.int64)
            flips = masks[self.syndrome[value & (1 << CODE_BITS) - 1]]
            who, which = np.nonzero(flips >= 0)
            found.append((number << 32 | value[who] ^ flips[who, which], prints[who], which == 0))
        return tuple(map(np.concatenate, zip(*found)))


def bits_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of differing bits of 64-bit values."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def _crowd_links(homes: np.ndarray, visitors: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that connect all near pairs of one large anchor; a pair already connected gives none."""
    group = np.arange(len(homes))
    for visitor in visitors:
        near = np.flatnonzero(bits_apart(homes, visitor) <= distance)
        groups, first = np.unique(group[near], return_index=True)
        yield from ((int(visitor), int(homes[i])) for i in near[first] if homes[i] != visitor)
        if len(groups) > 1:
            group[np.isin(group, groups)] = groups[0]


def _links(anchor, cell, prints, home, distance) -> pa.RecordBatch:
    """Links of whole anchors; rows are sorted by anchor and cell, homes first."""
    starts = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (cell[1:] != cell[:-1])))
    sizes, homes = np.diff(starts, append=len(anchor)), np.add.reduceat(home.astype(np.int64), starts)
    crowded = homes * sizes > SMALL_ANCHOR
    found = [link for start, size, count in zip(starts[crowded], sizes[crowded], homes[crowded])
             for link in _crowd_links(prints[start:start + count], prints[start:start + size], distance)]
    # Every home of the other anchors beside every row of its anchor.
    repeats = np.repeat(np.where(crowded, 0, sizes), homes)
    left = np.repeat(np.flatnonzero(home), repeats)
    right = np.arange(len(left)) - np.repeat(np.cumsum(repeats) - repeats, repeats) + np.repeat(
        np.repeat(starts, homes), repeats)
    a, b = prints[left], prints[right]
    near = (a != b) & (bits_apart(a, b) <= distance)
    found = np.array(found, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate([found[:, 0], a[near]])),
                                       pa.array(np.concatenate([found[:, 1], b[near]]))], ["a", "b"])


def near_links(prints: DataFrame, distance: int, column: str = "fingerprint", parts: int = 3) -> DataFrame:
    """Links (a, b) that join all 64-bit fingerprints within ``distance`` bits, directly or in steps.

    Equal fingerprints count once. An anchor with many near fingerprints gives links that connect
    them, not all their pairs. ``parts`` trades copies of each fingerprint (about 14 for each of three
    parts at distance 4) against comparisons per anchor: two parts suit billions of fingerprints.
    Null fingerprints have no links.
    """
    code, spark = AnchorCode(distance, parts), prints.sparkSession

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors, values, home = code.visits(batch.column(0).to_numpy())
            for i in range(0, len(anchors), 200_000):
                yield pa.RecordBatch.from_arrays([pa.array(x[i:i + 200_000]) for x in (anchors, values, home)],
                                                 ["anchor", "fingerprint", "home"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            rows = rows if held is None else [np.concatenate(x) for x in zip(held, rows)]
            # The last anchor may go on in the next batch.
            cut = np.flatnonzero((rows[0] != rows[0][-1]) | (rows[1] != rows[1][-1]))[-1:] + 1
            cut = int(cut[0]) if len(cut) else 0
            if cut:
                yield _links(*(x[:cut] for x in rows), distance)
            held = [x[cut:] for x in rows]
            if len(held[0]) > HELD_ROWS:
                # Its homes came first: link the visitors so far and keep only the homes.
                yield _links(*held, distance)
                held = [x[held[3]] for x in held]
        if held is not None:
            yield _links(*held, distance)

    single = prints.select(F.col(column).cast("long").alias("fingerprint")).where("fingerprint is not null").distinct()
    scratch = Scratch("anchors")
    spread_out = single.mapInArrow(spread, "anchor long, fingerprint long, home boolean")
    crowded = (spread_out.where("home").groupBy("anchor").count().where(F.col("count") > CELL_HOMES)
               .select("anchor", F.ceil(F.col("count") / CELL_HOMES).cast("int").alias("cells")))
    crowded = scratch.keep(crowded)
    if crowded.isEmpty():
        dealt = spread_out.withColumn("cell", F.lit(0).cast("long"))
    else:
        cells = F.coalesce("cells", F.lit(1))
        own = F.array(F.pmod(F.xxhash64("fingerprint"), cells).cast("int"))
        dealt = (spread_out.join(crowded, "anchor", "left")
                 .withColumn("all", F.sequence(F.lit(0), cells - 1))
                 .select("anchor", "fingerprint", F.when(F.col("home"), own).alias("at"), F.explode("all").alias("cell"))
                 .select("anchor", F.col("cell").cast("long").alias("cell"), "fingerprint",
                         F.coalesce(F.array_contains("at", F.col("cell")), F.lit(False)).alias("home")))
    return (dealt.select("anchor", "cell", "fingerprint", "home").repartition("anchor", "cell")
            .sortWithinPartitions("anchor", "cell", F.desc("home"))
            .mapInArrow(compare, "a long, b long").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct())
