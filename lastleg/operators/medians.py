"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .intervals import running_totals


def exact_medians(df: DataFrame, key: str, value: str, width: int) -> DataFrame:
    """``(key, median)``: the middle value of each key, or the mean of the two middle ones.

    Values are whole numbers without nulls.  Equal ones are counted first; the counts are then summed up
    in order, slice by slice of ``width``, so that no task has to sort a whole group.
    """
    counts = df.groupBy(key, value).agg(F.count("*").alias("rows"))
    sizes = df.groupBy(key).agg(F.count("*").alias("size"))
    upto = running_totals(counts, key, value, ["rows"], F.floor(F.col(value) / width)).join(sizes, key)
    low = F.min(F.when(F.col("rows") >= F.floor((F.col("size") + 1) / 2), F.col(value)))
    high = F.min(F.when(F.col("rows") >= F.floor(F.col("size") / 2) + 1, F.col(value)))
    return upto.groupBy(key).agg(((low + high) / 2).alias("median"))
