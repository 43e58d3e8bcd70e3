"""Benchmark passages in training texts, found by spaced-seed hashing.

A mask lays down which of a few consecutive words count; the others may have
been replaced.  Benchmark items are hashed under every mask at every word, and
so are the training texts; equal hashes give a place where the two may run in
parallel.  There, whole texts are compared word by word, and the stretch with
the most equal words, and few enough replaced ones, is what they share.

The benchmark is sent to the workers in blocks of bounded size, however large
it is, and every text is held against every block.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words that count (1) and words that may differ (0).  Together they hit every 14 words of which 2 are replaced,
#: 15 words with 3 replaced and 20 words with 4 replaced, wherever those stand.
MASKS = ("111011", "11111")
#: Equal words that make a leak, and their least share in the common stretch.
LEAST_EQUAL = 12
LEAST_SHARE = 0.8
#: Words of the shortest items that are looked for; any text might have shorter ones by chance.
LEAST_WORDS = 3
#: Characters of benchmark text in a block that is sent to the workers.
BLOCK_CHARS = 4_000_000
#: Training texts that are looked up at once.
TEXTS_AT_ONCE = 256
OVERLAP = "array<struct<item_id:long,word:int,words:int,equal:int>>"

#: Thai, Lao, Khmer, Burmese, Japanese and Chinese are written without spaces, so each character is a word.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
words_of = re.compile(rf"[^\W{UNSPACED}]+|[{UNSPACED}]").findall


class Index:
    """Benchmark items by their spaced-seed hashes."""

    def __init__(self, items: tuple[tuple[int, str], ...]):
        split = [words_of(text.lower()) for _, text in items]
        self.vocabulary = {w: i for i, w in enumerate(dict.fromkeys(w for words in split for w in words), 1)}
        self.items = [item for item, _ in items]
        self.size = np.array([len(words) for words in split], dtype=np.int64)
        self.first = np.cumsum(self.size) - self.size
        self.words = np.fromiter((self.vocabulary[w] for words in split for w in words), dtype=np.int64)
        self.owner = np.repeat(np.arange(len(items)), self.size)
        weight = np.random.default_rng(7).integers(1, 2**62, max(map(len, MASKS)), dtype=np.int64) | 1
        self.seeds = []
        # Items shorter than all masks are hashed whole.
        short = {n: "1" * n for n in range(LEAST_WORDS, min(map(len, MASKS))) if (self.size == n).any()}
        for size, mask in [(0, m) for m in MASKS] + list(short.items()):
            counts = [k for k, c in enumerate(mask) if c == "1"]
            key, at = self.hashed(self.words, counts, weight)
            inside = (self.owner[at] == self.owner[at + counts[-1]]) & ((size == 0) | (self.size[self.owner[at]] == size))
            key, at = key[inside], at[inside]
            order = np.argsort(key, kind="stable")
            self.seeds.append((counts, key[order], at[order]))
        self.weight = weight

    @staticmethod
    def hashed(words: np.ndarray, counts: list[int], weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The hash under a mask, and the place, wherever the benchmark has all the words that count."""
        places = max(0, len(words) - counts[-1])
        known = words > 0
        whole = known[:places].copy()
        for k in counts[1:]:
            whole &= known[k : k + places]
        at = np.flatnonzero(whole)
        key = np.zeros(len(at), dtype=np.int64)
        for k in counts:
            key += words[at + k] * weight[k]
        return key, at

    def parallels(self, words: np.ndarray, text: np.ndarray) -> np.ndarray:
        """``(text, item, place of the item's first word in words)`` for all hits of all masks."""
        found = [np.empty((0, 3), dtype=np.int64)]
        for counts, keys, places in self.seeds:
            key, at = self.hashed(words, counts, self.weight)
            low = np.searchsorted(keys, key)
            hit = np.flatnonzero(keys[np.minimum(low, len(keys) - 1)] == key) if len(keys) else low[:0]
            low, at = low[hit], at[hit]
            many = np.searchsorted(keys, key[hit], side="right") - low
            place = places[np.repeat(low - (np.cumsum(many) - many), many) + np.arange(many.sum())]
            at, item = np.repeat(at, many), self.owner[place]
            found.append(np.stack([text[at], item, at - (place - self.first[item])], axis=1))
        return np.unique(np.concatenate(found), axis=0)

    def overlaps(self, texts: list[str], least: int, share: float) -> list[list[dict]]:
        """For each text, and each item it shares a long enough stretch with, the best such stretch."""
        split = [words_of(t.lower()) + [None] * max(map(len, MASKS)) for t in texts]  # no seed reaches into the next text
        size = np.array([len(words) for words in split], dtype=np.int64)
        first = np.cumsum(size) - size
        words = np.fromiter(map(self.vocabulary.get, chain.from_iterable(split), repeat(0)), dtype=np.int64, count=size.sum())
        best: list[dict[int, dict]] = [{} for _ in texts]
        for text, item, shift in self.parallels(words, np.repeat(np.arange(len(texts)), size)).tolist():
            own = self.words[self.first[item] : self.first[item] + self.size[item]]
            low, high = max(0, first[text] - shift), min(len(own), first[text] + size[text] - shift)
            same = own[low:high] == words[shift + low : shift + high]
            needed = min(least, len(own))
            if same.sum() < needed:
                continue
            # An equal word gains what keeps the share.  A stretch keeps it if the total doesn't fall from start to end;
            # the longest one up to each end starts where the total first lay as low.
            total = np.append(0, np.cumsum(np.where(same, 1 - share, -share))).round(6)
            starts = np.searchsorted(-np.minimum.accumulate(total), -total)
            count = np.append(0, np.cumsum(same))
            end = int(np.argmax(count - count[starts]))
            start = int(starts[end])
            equal = int(count[end] - count[start])
            if equal >= needed and equal > best[text].get(item, {"equal": 0})["equal"]:
                word = int(shift + low + start - first[text])
                best[text][item] = {"item_id": self.items[item], "word": word, "words": end - start, "equal": equal}
        return [[found[k] for k in sorted(found)] for found in best]


@lru_cache(maxsize=2)
def index_of(items: tuple[tuple[int, str], ...]) -> Index:
    """One index for each block and worker."""
    return Index(items)


def benchmark_blocks(benchmark: DataFrame) -> list[tuple[tuple[int, str], ...]]:
    """All items with a text, in blocks of about BLOCK_CHARS characters."""
    items = benchmark.select("item_id", "text").where("text is not null").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS)
    own = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(blocks, 1)))
    return [tuple(sorted(map(tuple, items.where(own == k).collect()), key=str)) for k in range(blocks)]


def shared_passages(df: DataFrame, text: str, found: str, benchmark: DataFrame,
                    least: int = LEAST_EQUAL, share: float = LEAST_SHARE) -> DataFrame:
    """``df`` with the benchmark passages in column ``text`` as array column ``found``.

    There is an entry for each item of which the text has ``least`` equal words
    or more in one stretch, in which at least ``share`` of the words are equal:
    the item, the stretch's first word in the text, its length and its equal
    words.  Case and punctuation don't count.  Null and empty texts and an empty
    benchmark give empty arrays.  Of items with fewer words than ``least`` a text must have
    all words; items of fewer than LEAST_WORDS are never found.
    """
    context = df.sparkSession.sparkContext

    def search(sent):
        @F.arrow_udf(OVERLAP)
        def searched(column: pa.Array) -> pa.Array:
            index = index_of(sent.value)
            texts = [t or "" for t in column.to_pylist()]
            out = [x for k in range(0, len(texts), TEXTS_AT_ONCE) for x in index.overlaps(texts[k : k + TEXTS_AT_ONCE], least, share)]
            kinds = {"item_id": pa.int64(), "word": pa.int32(), "words": pa.int32(), "equal": pa.int32()}
            return pa.array(out, pa.list_(pa.struct(list(kinds.items()))))

        return searched.asNondeterministic()(F.col(text))  # so that Spark calls it once for each text

    columns = [search(context.broadcast(block)) for block in benchmark_blocks(benchmark)]
    return df.withColumn(found, F.concat(*columns) if columns else F.array().cast(OVERLAP))


def leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item that share a passage."""
    texts = documents.select("doc_id", F.col("text").alias("body"))
    return shared_passages(texts, "body", "found", benchmark).select("doc_id", F.inline("found"))


def document_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """The benchmark passages in all documents."""
    return leaks(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
