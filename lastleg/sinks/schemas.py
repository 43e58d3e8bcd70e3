"""Declared output types of the published views.

A view is published with fixed field types: geo points and exact-match text
fields carry their kind in the field metadata (``{"kind": "geo_point"}`` or
``{"kind": "keyword"}``) so a search index or any other consumer can map them
without guessing, and every column is cast to its declared type.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from .documents import PRIVATE_COLUMNS

GEO_POINT = {"kind": "geo_point"}
KEYWORD = {"kind": "keyword"}

#: Free text, searched by words; all other text is a name, a label or a number to be matched as a whole.
FREE_TEXT = ("address", "locality", "description")


def declared_schema(view: DataFrame) -> StructType:
    """The view's schema with each field's kind as metadata: ``lat,lng`` columns are geo points, names and labels keywords."""
    def kind(f: StructField) -> dict:
        if f.dataType.simpleString() != "string" or f.name in FREE_TEXT:
            return {}
        return GEO_POINT if f.name.endswith("_location") else KEYWORD

    return StructType([StructField(f.name, f.dataType, f.nullable, {**(f.metadata or {}), **kind(f)}) for f in view.schema.fields])


def field_types(schema: StructType) -> dict[str, dict]:
    """Each published field's type for a search index: its declared kind, or its plain data type."""
    def kind(f: StructField) -> str:
        return (f.metadata or {}).get("kind") or ("text" if f.dataType.simpleString() == "string" else f.dataType.simpleString())

    return {f.name: {"type": kind(f)} for f in schema.fields if f.name not in PRIVATE_COLUMNS}


def write_field_types(spark: SparkSession, schema: StructType, folder: str) -> None:
    """Write the field types as one JSON line."""
    spark.createDataFrame([(json.dumps({"properties": field_types(schema)}),)], "value string").coalesce(1).write.text(folder)


def conform(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select exactly the schema's fields, cast to its types and carrying its metadata.

    Missing fields raise; extra fields are dropped.
    """
    if isinstance(schema, str):
        schema = DataType.fromDDL(schema)
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing fields: {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name, metadata=f.metadata or {})
                       for f in schema.fields])
