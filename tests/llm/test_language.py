"""Held-out accuracy, and the kernel against sets of character runs."""

import numpy as np
from pyspark.sql import functions as F

from lastleg.llm import language
from tests.conftest import tables


def test_held_out_accuracy(spark):
    documents = spark.read.parquet(tables("sf0.1") + "/documents.parquet")
    got = language.document_languages(spark, tables("sf0.1")).join(documents, "doc_id")
    right, low = got.where("held_out and lang is not null and text is not null").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.percentile("score", 0.001)).first()
    print(right, low)
    assert right > 0.99
    assert got.where("score < 0 or score > 1").count() == 0


def test_runs_are_the_texts_character_runs():
    def slow(text):
        clean = " " + " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split()) + " "
        return {clean[i : i + n] for n in language.RUNS for i in range(len(clean) - n + 1)}

    for text in ["Élan, vital!", "a", "x1y  2 z", "word " * 50]:
        row = np.zeros(language.COLUMNS)
        language.mark_runs(text, row)
        assert row.sum() == len(slow(text))


def test_long_texts_are_read_whole(monkeypatch):
    text = " ".join(f"{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(400))
    whole, sliced = np.zeros(language.COLUMNS), np.zeros(language.COLUMNS)
    language.mark_runs(text, whole)
    monkeypatch.setattr(language, "CHARS_AT_ONCE", 100)
    language.mark_runs(text, sliced)
    assert (sliced >= whole).all()


def test_odd_rows(spark):
    rows = [(1, None, "en"), (2, "", "en"), (3, "12 !?", "de"), (4, "the house and the garden", "en"),
            (5, "das haus und der garten", "de"), (5, "das haus und der garten", "de"), (None, "le jardin", "fr"), (6, "the garden", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("runs", F.lit(1)).withColumn("body", F.lit(1))
    model = language.learn(df, "text", "lang", "doc_id")
    assert model[0] == ["de", "en"]
    got = {r.doc_id: r.found for r in language.identify(df, "text", "found", model).collect()}
    assert [got[k].lang for k in (1, 2, 3, 4, 5, 6)] == ["und", "und", "und", "en", "de", "en"]
    nothing = language.learn(df.limit(0), "text", "lang", "doc_id")
    assert {r.found.lang for r in language.identify(df, "text", "found", nothing).collect()} == {"und"}
