"""Encoding and decoding against the tokenizers library."""

import os
import random
import unicodedata

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lastleg.llm import bpe
from tests.conftest import tables

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Texts made up for the test.
TEXTS = [
    None, "", " \n\t", "Hello, World's  don't DON'T", "<|endoftext|>x<|startoftext|><|STARTOFTEXT|>", "ÉΣΑΣ ΑΣ İI ß ǅ",
    "a" * 5001, "ab" * 3000 + "!" * 777, "12 345½²٣", "é \u0085 \u001c\u001fx y\x00\x07", "日本語 텍스트 🙂🙃👩‍👩‍👧", "x' 'll'd'",
]


def test_codec_equals_library():
    library, own = Tokenizer.from_file(PATH), bpe.Codec(bpe.read_description(PATH))
    rng = random.Random(5)
    # Characters of an old Unicode version: libraries differ in which newer ones they know as letters.
    points = [c for c in range(0x3000) if unicodedata.ucd_3_2_0.category(chr(c)) != "Cn"]
    noise = ["".join(chr(rng.choice(points)) for _ in range(60)) for _ in range(300)]
    words = [" ".join("".join(rng.choice("aehinorst'") for _ in range(rng.randint(1, 14))) for _ in range(50)) for _ in range(50)]
    texts = [t or "" for t in TEXTS] + words + noise
    flat, ends = own.encode(texts)
    for text, ids in zip(texts, np.split(flat, ends[1:-1])):
        expected = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == expected, text
        assert own.decode(ids.tolist()) == library.decode(expected, skip_special_tokens=False)


def test_columns_round_trip(spark):
    df = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(TEXTS)], "id long, text string, ids string")
    got = bpe.decode(bpe.encode(df, "text", "ids", PATH), "ids", "back", PATH).orderBy("id").collect()
    library = Tokenizer.from_file(PATH)
    for row, text in zip(got, TEXTS):
        assert row.ids == library.encode(text or "", add_special_tokens=False).ids
        assert row.back == library.decode(row.ids, skip_special_tokens=False)


def test_every_document(spark):
    df = bpe.document_tokens(spark, tables("odd"), PATH)
    source = spark.read.parquet(tables("odd") + "/documents.parquet")
    assert df.count() == source.count()
    library = Tokenizer.from_file(PATH)
    counts = {r.doc_id: r.n_tokens for r in df.collect()}
    for r in source.where(F.col("doc_id") < 40).collect():
        assert counts[r.doc_id] == len(library.encode(r.text or "", add_special_tokens=False).ids)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.tokenized_documents(df, PATH).collect() == []
