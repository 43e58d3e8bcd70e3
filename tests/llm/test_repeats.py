"""What is left of documents, against a table of all 200-byte strings."""

import hashlib
import random
from collections import Counter

import pytest

from lastleg.llm import repeats
from tests.conftest import tables


def slow(texts):
    seen = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - 199):
            if seen[t[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((len(t), sum(gone), sum(g > p for g, p in zip(gone, b"\0" + gone)), hashlib.sha256(kept).hexdigest()))
    return out


def made():
    rng = random.Random(9)
    word = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    passages = [word(n) for n in (150, 170, 198, 199, 200, 201, 250, 400, 900)]
    texts = [None, "", "x" * 199, "x" * 200, "y" * 201, "ab" * 400, word(5000)]
    for _ in range(150):
        texts.append("".join(rng.choice([word(rng.randint(0, 120)), rng.choice(passages), rng.choice(passages)[rng.randint(0, 90):]]) for _ in range(rng.randint(1, 7))))
    return texts + texts[20:30]


@pytest.mark.parametrize("size", [2_000_000, 3000])
def test_made_texts(spark, tmp_path, monkeypatch, size):
    monkeypatch.setattr(repeats, "BYTES_A_BUCKET", size)
    texts = made()
    spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, key string").write.parquet(f"{tmp_path}/documents.parquet")
    got = repeats.document_repeats(spark, str(tmp_path)).collect()
    want = slow([(t or "").encode() for t in texts])
    assert [tuple(r)[1:] for r in sorted(got)] == want


def test_sample_documents(spark):
    source = sorted(spark.read.parquet(tables("odd") + "/documents.parquet").select("doc_id", "text").collect(), key=lambda r: (r.doc_id, r.text or ""))
    want = slow([(r.text or "").encode() for r in source])
    got = repeats.document_repeats(spark, tables("odd")).collect()
    assert sorted(tuple(r) for r in got) == sorted((r.doc_id, *w) for r, w in zip(source, want))
    assert repeats.without_repeats(spark.read.parquet(tables("odd") + "/documents.parquet").limit(0)).collect() == []
