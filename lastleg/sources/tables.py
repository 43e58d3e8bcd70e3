"""Readers for the operational tables.

Every job reads its inputs through :class:`Tables`, so the same plan runs over
Parquet exports, a JDBC database or any other Spark source.  Reads are lazy:
Catalyst prunes the columns and pushes the filters of each plan into the scan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

#: The tables the views read, by the names used throughout the package.
TABLE_NAMES = (
    "zones",
    "outlets",
    "riders",
    "delivery_orders",
    "code_checks",
    "order_calls",
    "rider_pings",
    "attendance_marks",
    "duty_sessions",
    "support_tickets",
    "shipments",
    "shipment_states",
)


def parquet_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table stored as ``<root>/<name>.parquet`` (a file or a folder)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict | None = None,
) -> DataFrame:
    """A relational table read in parallel slices of ``partition_column``.

    Filters and projections of the plan are pushed into the database query.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


class Tables:
    """Named access to the input tables, read lazily and once per name.

    ``loader(name)`` returns the DataFrame for a table; by default it reads
    ``<root>/<name>.parquet``.  ``overrides`` replaces single tables, which is
    how a streaming micro-batch or a test substitutes its own rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        loader: Callable[[str], DataFrame] | None = None,
        overrides: dict[str, DataFrame] | None = None,
    ):
        if loader is None and root is None:
            raise ValueError("give a root folder or a loader")
        self.spark = spark
        self.root = root
        self._loader = loader or (lambda name: parquet_table(spark, root, name))
        self._frames: dict[str, DataFrame] = dict(overrides or {})
        self._read: set[str] = set()

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._loader(name)
            self._read.add(name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]

    def has_override(self, name: str) -> bool:
        """True when ``name`` was supplied as a DataFrame rather than read from the source."""
        return name in self._frames and name not in self._read

    def with_tables(self, **frames: DataFrame) -> "Tables":
        """A copy in which the named tables are replaced."""
        merged = {k: v for k, v in self._frames.items() if k not in self._read}
        merged.update(frames)
        return Tables(self.spark, self.root, self._loader, merged)
