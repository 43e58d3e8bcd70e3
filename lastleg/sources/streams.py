"""Streaming reads of the tables: each table as a Structured Streaming source.

A table stored as a folder of files streams that folder; a table stored as a
single file streams its parent folder restricted to that file name.  New
files arriving in the folder become new micro-batches.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession


def _table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None,
                 max_bytes_per_trigger: int | None = None) -> DataFrame:
    """``<root>/<name>.parquet`` as a streaming DataFrame with the table's schema.

    A micro-batch can be bounded by its number of files or by their size, not by both.
    """
    path = _table_path(root, name)
    batch = spark.read.parquet(path)
    reader = spark.readStream.schema(batch.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    files = batch.inputFiles()
    is_single_file = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    if is_single_file:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(posixpath.dirname(path))
    return reader.parquet(path)
