"""Insert-only load rules: new keys, new periods, first copies.

Loads never update a stage row. Two rules exist:

* key loads (titles, videos) insert rows whose key is not null and not yet staged; among the
  copies of one key in the landed batches, the first (smallest batch, then position) wins;
* period loads (weekly charts, all-time snapshots) insert whole periods not yet staged; for
  each period only the rows of the smallest batch carrying it are kept.

Both are written as set operations over any number of batches at once, which equals applying the
batches one by one in ascending batch order. Hot keys are safe: the first copy is picked with an
aggregate that combines on the map side, and periods are reduced to one row each before they are
joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_copy(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
               columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the copy with the smallest ``order`` tuple.

    ``min_by`` over a struct is a partial aggregate, so a key holding a third of all rows is
    folded per partition before the shuffle instead of landing whole in one task.
    """
    keys = list(keys)
    columns = [c for c in (columns or df.columns) if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    picked = (df.groupBy(*keys)
                .agg(F.min_by(F.struct(*[F.col(c) for c in columns]), F.struct(*order_cols)).alias("_first")))
    return picked.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in columns])


def first_batch_per_period(df: DataFrame, periods: Sequence[str], batch: str = "job_id") -> DataFrame:
    """Rows of the smallest batch that carries each period (repeated rows stay as they are).

    The period table holds one row per period, so AQE turns the join back into a broadcast
    hash join once it has measured it; beyond its threshold the join stays a shuffle join.
    """
    periods = list(periods)
    first = df.groupBy(*periods).agg(F.min(batch).alias(batch))
    return df.join(first, on=periods + [batch], how="left_semi")


def new_keys(batch_rows: DataFrame, stage: DataFrame | None, key: str,
             order: Sequence[str | Column], columns: Sequence[str]) -> DataFrame:
    """Rows to append to a key-loaded stage: first copies of non-null keys not yet staged."""
    valid = batch_rows.filter(F.col(key).isNotNull())
    firsts = first_copy(valid, [key], order, columns=[c for c in columns if c != key])
    if stage is not None:
        firsts = firsts.join(stage.select(key).filter(F.col(key).isNotNull()), on=key, how="left_anti")
    return firsts.select(*columns)


def new_periods(batch_rows: DataFrame, stage: DataFrame | None, period: str, columns: Sequence[str],
                batch: str = "job_id") -> DataFrame:
    """Rows to append to a period-loaded stage: whole periods not yet staged, first batch only.

    Periods are compared as typed values (dates), never as text.
    """
    rows = first_batch_per_period(batch_rows.filter(F.col(period).isNotNull()), [period], batch)
    if stage is not None:
        staged = stage.select(period).distinct()
        rows = rows.join(staged, on=period, how="left_anti")
    return rows.select(*columns)
