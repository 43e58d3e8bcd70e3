"""Collocations against counts of all phrases in plain Python."""

import random
import re
from collections import Counter

from lastleg.llm import collocations as co


def brute_force(rows, longest, least, top):
    counts, totals = {}, Counter()
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            own.update(" ".join(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        n, found = totals[lang], []
        frequent = {p: a for p, a in own.items() if a >= least and " " in p}
        for phrase, a in frequent.items():
            words = phrase.split(" ")
            if any(f" {phrase} " in f" {other} " and b >= a for other, b in frequent.items() if len(other) > len(phrase)):
                continue
            cuts = []
            for k in range(1, len(words)):
                left, right = own[" ".join(words[:k])], own[" ".join(words[k:])]
                cuts.append((1000 * a * n // (left * right), k, left, right))
            score, _, left, right = min(cuts)
            found.append((-score, -a, phrase.encode(), (lang, phrase, a, left, right, n, score)))
        out += [(row[0], rank, *row[1:]) for rank, (_, _, _, row) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def made_up(rng, n):
    words = ["The", "the", "café", "cat", "sat", "ON", "mat x", "x", "\x00", "a-b", "ü"]
    fixed = ["new york city hall", "once upon a time there was", "X x x x x x"]
    for _ in range(n):
        parts = [rng.choice(fixed) if rng.random() < 0.2 else rng.choice(words) for _ in range(rng.randint(0, 60))]
        yield "".join(p + rng.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\n", "!\r"]) for p in parts), rng.choice(["en", "fr", None])


def rows_of(df):
    return sorted(tuple(r) for r in df.select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect())


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(co, "SHARD_BYTES", 3000)
    rows = [*made_up(random.Random(4), 500), (None, "en"), ("", "de"), (None, None)]
    df = spark.createDataFrame([(t, lang, "other") for t, lang in rows], "text string, lang string, phrase string").repartition(5)
    expected = brute_force(rows, 5, 8, 300)
    assert len(expected) > 300
    assert rows_of(co.collocations(df, least=8, top=300)) == expected


def test_tables_without_words(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    assert co.collocations(empty).collect() == []
    assert co.collocations(spark.createDataFrame([(" .\n", "en"), (None, None)], "text string, lang string")).collect() == []
