"""Language identification with string kernels.

Two texts are alike by the runs of 2, 3 and 4 characters that occur in both,
each counted once, over the geometric mean of how many either has.  A bounded
sample of labelled texts is described by its likeness to some of its own texts,
the landmarks (Nyström's method), and ridge regression learns one score for
each language against all others.

Likeness to landmarks and regression are both linear in which character runs a
text has, so their product is one weight for each run and language.  Texts are
scored in batches: a matrix of texts by runs, times that matrix of weights.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Lengths of the character runs, and the number of columns they are hashed to.
RUNS = (2, 3, 4)
COLUMNS = 1 << 16
#: Labelled texts that are learnt from, and landmarks among them, for each language.
SAMPLE = 300
LANDMARKS = 60
RIDGE = 1e-3
#: Texts in a matrix, and characters that are hashed at once.
TEXTS_AT_ONCE = 64
CHARS_AT_ONCE = 1_000_000
UNKNOWN = "und"


@cache
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def mark_runs(text: str, row: np.ndarray) -> None:
    """Set ``row`` to 1 at the columns of all runs in ``text``; leave it if there is no letter."""
    weight = np.random.default_rng(11).integers(1, 2**32, (len(RUNS), max(RUNS)), dtype=np.uint32) | 1
    for at in range(0, len(text), CHARS_AT_ONCE):
        # Slices overlap, so no run is lost between them.
        piece = " " + text[max(0, at - max(RUNS)) : at + CHARS_AT_ONCE].lower() + " "
        code = np.frombuffer(piece.encode("utf-32-le", "replace"), dtype=np.uint32)
        letter = letters()[code]
        if not letter.any():
            continue
        keep = letter | np.append(True, letter[:-1])
        code = np.where(letter, code, 32)[keep].astype(np.uint32)
        for own, n in zip(weight, RUNS):
            places = len(code) - n + 1
            if places > 0:
                key = code[:places] * own[0]
                for k in range(1, n):
                    key += code[k : k + places] * own[k]
                row[key >> np.uint32(32 - COLUMNS.bit_length() + 1)] = 1


def run_columns(text: str) -> Column:
    """The runs of a text column as a bit string of fixed size."""

    @F.arrow_udf("binary")
    def marked(column: pa.Array) -> pa.Array:
        out = []
        for value in column:
            row = np.zeros(COLUMNS, dtype=np.uint8)
            mark_runs(value.as_py() or "", row)
            out.append(np.packbits(row).tobytes())
        return pa.array(out, pa.binary())

    return marked(F.col(text))


def learn(documents: DataFrame, text: str, language: str, key: str,
          sample: int = SAMPLE, landmarks: int = LANDMARKS) -> tuple[list[str], np.ndarray]:
    """The languages in column ``language`` and the weights (runs by languages) that tell them apart.

    Learns from up to ``sample`` texts of each language, picked by the hash of
    column ``key``.  Rows without language or text are passed over.
    """
    usable = documents.select(F.col(key).alias("key"), F.col(language).alias("language"), F.col(text).alias("body")).where(
        "language is not null and key is not null and body is not null")
    place = F.row_number().over(Window.partitionBy("language").orderBy(F.xxhash64("key"), "key"))
    keys = [r.key for r in usable.select("key", "language", place.alias("place")).where(F.col("place") <= sample).collect()]
    rows = usable.where(F.col("key").isin(keys)).select("key", "language", run_columns("body").alias("runs")).collect() if keys else []
    rows = sorted({(r.language, r.key): r for r in rows}.values(), key=lambda r: (r.language, r.key))
    marks = np.frombuffer(b"".join(r.runs for r in rows), dtype=np.uint8).reshape(len(rows), COLUMNS // 8)
    filled = marks.any(axis=1)
    rows, marks = [r for r, f in zip(rows, filled) if f], marks[filled]
    if not rows:
        return [], np.zeros((COLUMNS, 0), dtype=np.float32)
    names = sorted({r.language for r in rows})
    target = np.array([[float(r.language == n) for n in names] for r in rows])
    chosen = np.concatenate([np.flatnonzero(target[:, k])[:landmarks] for k in range(len(names))])

    def unit(some: np.ndarray) -> np.ndarray:
        bits = np.unpackbits(some, axis=1).astype(np.float32)
        return bits / np.sqrt(bits.sum(axis=1, keepdims=True))

    marked = unit(marks[chosen])
    alike = np.concatenate([unit(marks[k : k + 64]) @ marked.T for k in range(0, len(rows), 64)]).astype(np.float64)
    values, vectors = np.linalg.eigh(alike[chosen])
    root = vectors / np.sqrt(np.maximum(values, 1e-8))
    features = alike @ root
    solved = np.linalg.solve(features.T @ features + RIDGE * len(rows) * np.eye(len(chosen)), features.T @ target)
    return names, (marked.T @ (root @ solved)).astype(np.float32)


def identify(df: DataFrame, text: str, found: str, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """``df`` with the language of column ``text`` as column ``found``, a struct of ``lang`` and ``score``.

    The score runs from 0 to 1.  Null texts, texts without a letter, and all
    texts if nothing was learnt, are ``und`` with score 0.  Of equal scores the
    language first in the alphabet wins.
    """
    sent = df.sparkSession.sparkContext.broadcast(model)  # of a size set by COLUMNS and the number of languages

    @F.arrow_udf("struct<lang:string,score:double>")
    def identified(column: pa.Array) -> pa.Array:
        names, weights = sent.value
        langs, scores = [], []
        for at in range(0, len(column), TEXTS_AT_ONCE):
            texts = column[at : at + TEXTS_AT_ONCE].to_pylist()
            runs = np.zeros((len(texts), COLUMNS), dtype=np.float32)
            for row, value in zip(runs, texts):
                mark_runs(value or "", row)
            size = runs.sum(axis=1)
            score = runs @ weights / np.sqrt(np.maximum(size, 1))[:, None]
            for n, own in zip(size.tolist(), score):
                known = n > 0 and len(names)
                langs.append(names[int(own.argmax())] if known else UNKNOWN)
                scores.append(float(np.clip(own.max(), 0, 1)) if known else 0.0)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return df.withColumn(found, identified.asNondeterministic()(F.col(text)))  # so that Spark calls it once for each text


def held_out(key: str) -> Column:
    """Whether a document is kept for measuring and never learnt from: a third of all, by checksum."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learnt from the labelled ones that aren't held out."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    model = learn(documents.where(~held_out("doc_id")), "text", "lang", "doc_id")
    texts = documents.select("doc_id", held_out("doc_id").alias("held_out"), "text")
    return identify(texts, "text", "found", model).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
