"""Fingerprints and groups against brute force over all pairs."""

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from lastleg.llm import simhash
from lastleg.llm.connected import components
from tests.conftest import tables


def slow_fingerprint(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints):
    """Smallest index reachable from each index over links of two bits or fewer."""
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return [find(i) for i in range(len(prints))]


def test_documents_equal_brute_force(spark):
    got = simhash.document_fingerprints(spark, tables("odd")).collect()
    texts = spark.read.parquet(tables("odd") + "/documents.parquet").select("doc_id", "text").distinct().orderBy("doc_id").collect()
    prints = [slow_fingerprint(t.text) for t in texts]
    expected = {(t.doc_id, f"{p:016x}", texts[g].doc_id) for t, p, g in zip(texts, prints, slow_groups(prints))}
    assert {tuple(r) for r in got} == expected


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_crowded_values_lose_no_link(spark, distance):
    rng = random.Random(distance)
    seeds = [rng.getrandbits(64) for _ in range(40)]
    prints = {seeds[0] ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(400)}
    prints |= {s ^ rng.choice([0, 1, 6, 1 << 63]) for s in seeds for _ in range(3)}
    prints = sorted(simhash.signed(p) for p in prints)
    df = spark.createDataFrame([(p,) for p in prints], "print long").checkpoint()
    links = simhash.near_links(df, distance)
    mask = (1 << 64) - 1
    assert all(((r.a ^ r.b) & mask).bit_count() <= distance for r in links.distinct().collect())
    roots = {r.node: r.root for r in components(links, "a", "b").collect()}
    label, changed = dict(zip(prints, prints)), True
    near = {a: [b for b in prints if ((a ^ b) & mask).bit_count() <= distance] for a in prints}
    while changed:
        fresh = {a: min(label[b] for b in near[a]) for a in prints}
        changed, label = fresh != label, fresh
    assert {p: roots.get(p, p) for p in prints} == label


def test_empty_and_clashing_columns(spark):
    df = spark.createDataFrame([], "doc_id long, text string, print string, root int")
    assert simhash.near_duplicates(df).collect() == []
    rows = [(7, None, "x"), (3, "", "x"), (5, " \t", None), (9, "One two", "x"), (8, "one\ntwo", "x")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, print string"))
    assert {r.doc_id: r.component_id for r in got.collect()} == {7: 3, 3: 3, 5: 3, 9: 8, 8: 8}
    assert got.where(F.col("doc_id") == 3).first().fingerprint == "0" * 16
