"""Benchmark passages against comparison at every offset."""

import random
from itertools import combinations

from lastleg.llm import decontaminate as d
from tests.conftest import tables


def slow(text, item, least, share):
    """Whether any stretch at any offset has enough equal words."""
    a, b = d.words_of((text or "").lower()), d.words_of((item or "").lower())
    least = min(least, len(b))
    if least < 3:
        return False
    for shift in range(-len(b), len(a)):
        same = [0 <= shift + k < len(a) and a[shift + k] == w for k, w in enumerate(b)]
        for i in range(len(b)):
            for j in range(i + least, len(b) + 1):
                if sum(same[i:j]) >= max(least, share * (j - i)):
                    return True
    return False


def test_replaced_words_are_tolerated(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    items = [(k, " ".join(word() for _ in range(n))) for k, n in enumerate([12, 15, 20, 40, 40, 11, 3])] + [(90, None), (91, "")]
    texts = []
    for _, item in items[:7]:
        for replaced in (0, 1, 3, 7, 12):
            words = item.split()
            for k in rng.sample(range(len(words)), min(replaced, len(words))):
                words[k] = word()
            texts.append(" ".join([word() for _ in range(rng.randint(0, 30))] + words + [word() for _ in range(9)]).upper() + "!")
            texts.append("; ".join(words[len(words) // 3 :]))
    texts += [None, "", "..", items[3][1] * 200]
    df = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame(items + items[:2], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in d.leaks(df, bench).collect()}
    exact = {(k, i) for k, t in enumerate(texts) for i, item in items if slow((t or "")[:3000], item, 12, 0.8)}
    assert got <= exact
    assert got == exact


def test_masks_hit_all_replacements():
    for n, replaced in [(14, 2), (15, 3), (20, 4)]:
        for places in combinations(range(n), replaced):
            assert any(all(m == "0" or at + k not in places for k, m in enumerate(mask))
                       for mask in d.MASKS for at in range(n - len(mask) + 1)), places


def test_planted_passages(spark):
    got = d.document_leaks(spark, tables("sf0.01"))
    found = {(r.doc_id, r.item_id) for r in got.collect()}
    documents = {r.doc_id: r.text or "" for r in spark.read.parquet(tables("sf0.01") + "/documents.parquet").collect()}
    items = spark.read.parquet(tables("sf0.01") + "/benchmark.parquet").collect()
    whole = {(k, i.item_id) for i in items for k, t in documents.items() if i.text in t}
    assert whole and whole <= found


def test_blocks_and_empty_tables(spark, monkeypatch):
    documents = spark.read.parquet(tables("odd") + "/documents.parquet")
    bench = spark.read.parquet(tables("odd") + "/benchmark.parquet")
    whole = sorted(d.leaks(documents, bench).collect())
    monkeypatch.setattr(d, "BLOCK_CHARS", 1000)
    assert len(d.benchmark_blocks(bench)) > 3
    assert sorted(d.leaks(documents, bench).collect()) == whole
    assert d.leaks(documents, bench.limit(0)).collect() == []
    assert d.leaks(documents.limit(0), bench).collect() == []


def test_short_items_and_scripts_without_spaces(spark):
    items = [(1, "What is water?"), (2, "水是什么？它由氢和氧组成。"), (3, "Name two of the largest rivers"), (4, "Yes"), (5, "one two three four")]
    texts = ["So, what is WATER made of", "他问：水是什么？它由氢和氧组成。然后", "name two of the largest lakes", "yes, one two three", "Name two of the largest rivers!",
             "what is it", "one two three four five", None]
    got = d.leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in got.collect()) == [(0, 1), (1, 2), (4, 3), (6, 5)]
