"""Latest row per key, current versions and de-duplication.

Top-1 per key is written as ``row_number() == 1`` over a window.  Catalyst
turns that into a *partial* window-group limit before the shuffle, so each
map task forwards at most one row per key: a key that holds a third of all
rows costs one row per map task in the exchange, not a third of the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__rn"


def latest_per_key(df: DataFrame, keys, order_desc) -> DataFrame:
    """One row per ``keys``: the greatest by ``order_desc`` (each compared descending, nulls last)."""
    keys = [keys] if isinstance(keys, (str, Column)) else list(keys)
    order = [(F.col(c) if isinstance(c, str) else c).desc_nulls_last() for c in order_desc]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def current_versions(changes: DataFrame, key: str = "id",
                     order_desc=("last_updated", "change_id")) -> DataFrame:
    """Current state of each entity in a change log: its newest version.

    Newest means greatest ``last_updated``, then greatest ``change_id``, so a
    version that arrived late never displaces a newer one.
    """
    return latest_per_key(changes, key, order_desc)


def distinct_by(df: DataFrame, key) -> DataFrame:
    """Drop repeated deliveries of a row: keep one row per log key.

    The log tables promise that rows equal in their key are exact copies, so
    any survivor is the row.  Planned as a partial + final aggregation.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)
