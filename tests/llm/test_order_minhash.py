"""Order MinHash: what it is sensitive to, its values from a plain version, and odd texts."""

import random

import xxhash
from pyspark.sql import functions as F

from lastleg.llm import order_minhash as om


def hashed(*parts):
    """Spark's 64-bit hash of words, longs and ints, as an unsigned number."""
    seed = 42
    for part in parts:
        seed = xxhash.xxh64_intdigest(part, seed)
    return seed


def plain(text):
    """For each range the selected runs in text order."""
    words = text.encode().split()
    runs = [words[i : i + om.WORDS] for i in range(max(1, len(words) - om.WORDS + 1))] if words else []
    short = 64 - om.PLACE_BITS
    seen, ranges = {}, {}
    for place, run in enumerate(runs):
        own = hashed(*run) % 2**short
        seen[own] = seen.get(own, -1) + 1
        value = hashed(own.to_bytes(8, "little"), seen[own].to_bytes(4, "little")) % 2**short
        ranges.setdefault(value * om.BINS >> short, []).append((value, place))
    return {at: [v for v, _ in sorted(sorted(own)[: om.KEPT], key=lambda x: x[1])] for at, own in ranges.items()}


def test_likeness_equals_plain_version(spark):
    rng = random.Random(1)
    texts = [""]
    for _ in range(40):
        fresh = rng.choices(["un", "deux", "trois", "a", "b", "c", "d"], k=rng.randint(0, 300))
        texts.append(" ".join(texts[-1].split()[rng.randint(0, 50) :] + fresh))
    rows = spark.createDataFrame(list(zip(texts, texts[1:])), "a string, b string")
    got = rows.select(om.likeness(om.fingerprint(F.col("a")), om.fingerprint(F.col("b"))).alias("near")).collect()
    for row, (a, b) in zip(got, zip(map(plain, texts), map(plain, texts[1:]))):
        either = a.keys() | b.keys()
        assert row.near == (sum(a.get(k) == b.get(k) for k in either) / len(either) if either else 1)
    assert len({r.near for r in got}) > 20


def likeness(spark, a, b):
    row = spark.createDataFrame([(a, b)], "a string, b string")
    return row.select(om.likeness(om.fingerprint(F.col("a")), om.fingerprint(F.col("b")))).first()[0]


def test_follows_edits_and_order(spark):
    rng = random.Random(2)
    words = [str(rng.randint(0, 10**6)) for _ in range(3000)]
    text = " ".join(words)
    changed = list(words)
    for i in rng.sample(range(3000), 30):
        changed[i] = "new"
    halves = " ".join(words[1500:] + words[:1500])
    near, swapped = likeness(spark, text, " ".join(changed)), likeness(spark, text, halves)
    assert likeness(spark, text, "\n".join(words)) == 1
    assert 0.75 < near < 1
    assert 0.25 < swapped < 0.75  # the same runs, but half of the selected pairs stand the other way round
    assert likeness(spark, text, " ".join(words + words)) < 0.8  # repeated runs count
    assert likeness(spark, text, " ".join(reversed(words))) < 0.05


def test_odd_texts(spark):
    assert likeness(spark, None, " \n") == 1
    assert likeness(spark, "", "one") == 0
    assert likeness(spark, "one two", "one  two") == 1
    assert likeness(spark, "a " * 200_000, "a " * 200_000) == 1
    empty = spark.createDataFrame([], "text string").select(om.as_text(om.fingerprint(F.col("text"))))
    assert empty.collect() == []


def test_no_python_in_the_plan(spark):
    df = spark.createDataFrame([("a",)], "text string").select(om.as_text(om.fingerprint(F.col("text"))))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
