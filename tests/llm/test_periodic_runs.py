"""Periodic runs against a search of all starts and periods."""

import random
import time

from lastleg.llm.periodic_runs import LEAST, REPEATS, intervals_of, summaries, tiles_of, without_runs


def brute_force(words):
    """All runs ``(start, length, period)``: for each period, stretches of words that equal those one period on."""
    found = []
    for period in range(1, len(words) // REPEATS + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i + period < len(words) and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                length = i - start + period
                smaller = any(all(words[k] == words[k + p] for k in range(start, start + length - p)) for p in range(1, period))
                if length >= max(LEAST, REPEATS * period) and not smaller:
                    found.append((start, length, period))
                start = None
    return sorted(found)


def expected(words):
    runs = brute_force(words)
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return runs, " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up(rng):
    """Words of a small alphabet with loops in them."""
    words = []
    while len(words) < rng.randint(1, 150):
        part = [rng.choice("ab" if rng.random() < 0.5 else "abcdefgh") for _ in range(rng.randint(1, 14))]
        words += part * rng.choice([1, 1, 2, 4, 5, 9]) + part[: rng.randint(0, len(part))]
    return words


def test_equals_brute_force(spark):
    rng = random.Random(3)
    texts = [made_up(rng) for _ in range(400)]
    rows = [(i, rng.choice([" ", "\t", "  ", "\n"]).join(t)) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in without_runs(spark.createDataFrame(rows, "doc_id long, text string"), "text").collect()}
    assert len(got) == len(texts)
    assert sum(len(r.runs) for r in got.values()) > 300
    for i, words in enumerate(texts):
        runs, text = expected(words)
        assert [tuple(r) for r in got[i].runs] == runs, words
        assert got[i].collapsed == text


def test_odd_rows(spark):
    rows = [(1, None, "x"), (1, "", "x"), (1, "a b a b " * 4, "x"), (1, "a b a b " * 4, "x"), (None, "one", None)]
    out = without_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string"), "text")
    assert out.columns == ["doc_id", "text", "runs", "collapsed"]
    assert sorted(r.collapsed for r in out.collect()) == ["", "", "a b", "a b", "one"]
    assert summaries(out.limit(0)).collect() == []
    best = summaries(out).where("n_runs = 1").first()
    assert (best.start, best.length, best.period, best.exponent_milli) == (0, 8, 1, 8000)


def test_texts_that_go_on_in_the_next_one():
    # Made up: common lines at the end of one text and the start of the next look like one loop.
    rng = random.Random(6)
    line = [f"w{i}" for i in range(12)]
    texts = []
    for _ in range(300):
        own = [str(rng.random()) for _ in range(rng.randint(0, 9))]
        texts.append((line * rng.randint(0, 5) + own + line * rng.randint(0, 5))[rng.randint(0, 11) :])
    for text, tiles in zip(texts, tiles_of([" ".join(t) for t in texts])):
        found = [(i["start"], i["end"] - i["start"], i["period"]) for t in tiles for i in intervals_of(t)]
        runs = brute_force(text)
        assert set(runs) <= set(found)
        for start, length, period in found:  # pieces of a run are stitched later
            assert length < REPEATS * period or any(s <= start and start + length <= s + n and p == period for s, n, p in runs)


def test_very_long_texts(spark):
    # Made up: one word, and a loop of 30,000 words, over and over.
    loop = " ".join(map(str, range(30_000)))
    began = time.time()
    out = without_runs(spark.createDataFrame([(1, "a " * 300_000), (2, f"{loop} " * 5)], "doc_id long, text string"), "text")
    got = {r.doc_id: r for r in out.collect()}
    assert got[1].collapsed == "a" and got[2].collapsed == loop
    assert time.time() - began < 60
