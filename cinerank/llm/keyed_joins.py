"""Joins with a table of one row per key, where a few keys may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUSY_KEYS = 10_000


def join_per_key(rows: DataFrame, per_key: DataFrame, keys: list[str], n_rows: int, how: str = "inner") -> DataFrame:
    """``rows`` with the columns of ``per_key``, a table of one row per value of ``keys``.

    ``per_key`` also has ``n_with_key``, how many of the ``n_rows`` rows have the key.
    Keys that hold at least one in ``BUSY_KEYS`` rows are at most that many, so they
    are broadcast and their rows stay where they are; all other rows meet their key in
    a shuffle without busy keys.  Null keys match each other.  ``how`` is inner or left.
    """
    names = [f"__{k}" for k in keys]
    table = per_key.withColumnsRenamed(dict(zip(keys, names)))
    same = lambda: [F.col(k).eqNullSafe(F.col(n)) for k, n in zip(keys, names)]
    share = F.col("n_with_key") * BUSY_KEYS
    busy, rest = table.where(share >= n_rows), table.where(share < n_rows)
    near = rows.join(F.broadcast(busy), same())
    far = rows.join(F.broadcast(busy.select(names)), same(), "left_anti").join(rest, same(), how)
    return near.unionByName(far).drop(*names, "n_with_key")
