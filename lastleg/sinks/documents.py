"""Self-describing JSON documents, one per row of a keyed view.

Every column becomes a member of the document, explicit ``null`` included;
floating-point NaN becomes null, decimals keep their exact digits, text is
unchanged and timestamps are ISO-8601 local date-times with microseconds.
Delivery codes are left out of published documents by default.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

#: Columns never published in documents.
PRIVATE_COLUMNS = ("otp",)

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}


def document_key(*cols) -> Column:
    """Document id: the key columns as text, concatenated (e.g. rider id then date)."""
    parts = []
    for c in cols:
        c = F.col(c) if isinstance(c, str) else c
        parts.append(c.cast("string"))
    return F.concat(*parts)


def to_documents(view: DataFrame, key: Column, private=PRIVATE_COLUMNS) -> DataFrame:
    """``(doc_id, body)``: the key as text and the row as a JSON object."""
    members = []
    for field in view.schema.fields:
        if field.name in private:
            continue
        c = F.col(field.name)
        if isinstance(field.dataType, (DoubleType, FloatType)):
            c = F.nanvl(c, F.lit(None).cast(field.dataType))
        members.append(c.alias(field.name))
    return view.select(key.alias("doc_id"), F.to_json(F.struct(*members), JSON_OPTIONS).alias("body"))


def write_bulk_files(docs: DataFrame, folder: str, index: str) -> None:
    """Write documents as newline-delimited bulk-load files, packed with gzip: an
    action line naming the index and id, then the document, per row."""
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"), F.col("doc_id").alias("_id")).alias("index")))
    docs.select(F.concat(action, F.lit("\n"), F.col("body")).alias("value")).write.mode("errorifexists").text(folder, compression="gzip")
