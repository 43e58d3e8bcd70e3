"""Phrases whose words occur together far more often than apart, for each language.

Texts are dealt into shards, and each shard indexes its words like an FM-index:
suffixes of word numbers in sorted order, each with the place of the suffix one
word shorter.  All occurrences of a phrase are one interval of that order.
Taking every interval a word further to the left at once enumerates all phrases
of one more word, with their counts.  Spark sums the counts over all shards.

Most phrases are rare.  So a first pass sums the counts of word pairs alone, and
the second follows only phrases made of frequent pairs: a phrase can't be more
frequent than a pair in it.  Which pairs are frequent is kept in a bitmap of
fixed size by their hash.  Pairs that share a bit cost time, never a wrong count.

Words are parted by spaces and tabs, and phrases never reach over a full stop,
comma, semicolon, colon, exclamation or question mark, or line break.  A-Z are
lower-cased.  Null texts hold no words, null languages count as ``und``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lastleg.llm.connected import cut

LONGEST = 5
LEAST = 100
TOP = 2000
NO_LANGUAGE = "und"
#: A phrase goes if a longer one around it is as frequent, in percent.
SHARE = 100
#: Bytes of text in a shard; a longer text is a shard of its own.
SHARD_BYTES = 12_000_000
#: Size of the bitmap of frequent pairs: 16 MB.
FILTER_BITS = 27

BREAKS = b".,;:!?\n\x0b\x0c\r"
LETTERS = bytes(range(ord("A"), ord("Z") + 1))
PLAIN = bytes.maketrans(BREAKS + LETTERS + b"\t", b"\n" * len(BREAKS) + LETTERS.lower() + b" ")
END, NOTHING = 0, 1
COUNTS = pa.schema([("lang", pa.string()), ("words", pa.int32()), ("phrase", pa.string()), ("n", pa.int64())])
PAIRS = pa.schema([("pair", pa.int64()), ("n", pa.int64())])


class Shard:
    """The words of some texts of one language, as one row of numbers with ``END`` after each piece."""

    def __init__(self, texts: list[str], lang: str):
        number: dict[bytes, int] = defaultdict()
        number.default_factory = number.__len__
        number[b"\n"], number[b""] = END, NOTHING
        rows = []
        for text in texts:
            words = text.encode().translate(PLAIN).replace(b"\n", b" \n ").split(b" ")
            words.append(b"\n")
            rows.append(np.fromiter(map(number.__getitem__, words), dtype=np.int32, count=len(words)))
        row = np.concatenate(rows)
        self.row = row[row != NOTHING]
        self.names = list(number)
        seed = xxhash.xxh32_intdigest(lang)
        self.hashes = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in self.names), dtype=np.uint64, count=len(self.names))

    def pair_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """A hash of the words at each place and the next, and whether both are in one piece."""
        own = self.hashes[self.row]
        mixed = (own[:-1] * np.uint64(0x9E3779B97F4A7C15) + own[1:]) * np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ (mixed >> np.uint64(32)), (self.row[:-1] != END) & (self.row[1:] != END)

    def frequent_parts(self, frequent: np.ndarray) -> np.ndarray:
        """The row without words that are in no frequent pair, and with an ``END`` between words that aren't one."""
        pair, inside = self.pair_hashes()
        at = pair >> np.uint64(64 - FILTER_BITS)
        joined = inside & ((frequent[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)
        after, before = np.append(joined, False), np.append(False, joined)
        some = after | before
        spread = np.stack([self.row[some], np.where(after[some], -1, END)], axis=1).ravel()
        return spread[spread >= 0]


def ranks(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Ranks of pairs of numbers; equal pairs share one."""
    return np.unique(high.astype(np.int64) * (int(low.max()) + 1) + low, return_inverse=True)[1]


def phrases(row: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length from 2 words: where a phrase's first occurrence in sorted order starts, and its count.

    ``order`` sorts suffixes by their first ``longest`` words or more, and ``shorter``
    leads from a suffix to the one without its first word: the extension of an
    interval to the left, read backwards.
    """
    padded = np.append(row, np.zeros(2 * longest, dtype=row.dtype))
    rank, reach = padded.astype(np.int64), 1
    while reach < longest:
        rank = ranks(rank, np.append(rank[reach:], np.zeros(reach, dtype=rank.dtype)))
        reach *= 2
    order = np.argsort(rank, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    shorter = place[np.minimum(order + 1, len(order) - 1)]
    first = padded[order]
    new_word = np.append(True, first[1:] != first[:-1])
    interval, inside = np.cumsum(new_word), first != END
    for length in range(2, longest + 1):
        rest = interval[shorter]
        opens = new_word | np.append(True, rest[1:] != rest[:-1])
        inside = (first != END) & inside[shorter]
        starts = np.flatnonzero(opens)
        counts = np.diff(np.append(starts, len(order)))
        real = inside[starts]
        yield length, order[starts[real]], counts[real]
        interval = np.cumsum(opens)


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Shard]]:
    """The batches' texts by language, in shards of bounded size."""
    texts, size = defaultdict(list), 0
    for batch in batches:
        for text, lang in zip(batch[0].to_pylist(), batch[1].to_pylist()):
            texts[lang].append(text)
            size += len(text)
            if size >= SHARD_BYTES:
                yield from ((lang, Shard(own, lang)) for lang, own in texts.items())
                texts, size = defaultdict(list), 0
    yield from ((lang, Shard(own, lang)) for lang, own in texts.items())


def pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, shard in shards(batches):
        pair, inside = shard.pair_hashes()
        own, n = np.unique(pair[inside], return_counts=True)
        yield pa.record_batch([own.view(np.int64), n], schema=PAIRS)


def frequent_pairs(texts: DataFrame, least: int) -> np.ndarray:
    """A bitmap with a bit set for each pair of words that occurs ``least`` times or more.

    Bits are gathered in Spark, 32 to a number.  The driver gets at most as many numbers as the bitmap has.
    """
    counts = texts.mapInArrow(pair_counts, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    bits = counts.where(F.col("n") >= least).select(F.shiftrightunsigned("pair", 64 - FILTER_BITS).alias("bit"))
    found = bits.groupBy(F.shiftright("bit", 5).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, int(bit & 31))")).alias("bits")).toArrow()
    bitmap = np.zeros(1 << (FILTER_BITS - 5), dtype="<u4")
    bitmap[found["at"].to_numpy()] = found["bits"].to_numpy()
    return bitmap.view(np.uint8)


def phrase_counts(texts: DataFrame, longest: int, least: int) -> DataFrame:
    """``(lang, words, phrase, n)`` of all phrases with ``least`` occurrences or more; ``words`` 0 counts all words of the language."""
    sent = texts.sparkSession.sparkContext.broadcast(frequent_pairs(texts, least))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, shard in shards(batches):
            def found(words: int, phrase: pa.Array, n: np.ndarray) -> pa.RecordBatch:
                return pa.record_batch([pa.repeat(lang, len(n)), pa.repeat(pa.scalar(words, pa.int32()), len(n)),
                                        phrase.cast(pa.string()), n.astype(np.int64)], schema=COUNTS)

            names = pa.array(shard.names, pa.binary())
            single = np.bincount(shard.row, minlength=len(names))
            single[[END, NOTHING]] = 0
            yield found(0, pa.array([b""]), np.array([single.sum()]))
            used = np.flatnonzero(single)
            yield found(1, names.take(pa.array(used)), single[used])
            row = shard.frequent_parts(sent.value)
            for length, start, n in phrases(row, longest) if len(row) else ():
                yield found(length, pc.binary_join_element_wise(*[names.take(pa.array(row[start + k])) for k in range(length)], b" "), n)

    rows = texts.mapInArrow(count, "lang string, words int, phrase string, n long")
    return rows.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("words") == 0))


def collocations(documents: DataFrame, longest: int = LONGEST, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language, from 2 to ``longest`` words and with ``least`` occurrences or more.

    A phrase of ``a`` occurrences is cut in two at the place where its parts, with
    ``l`` and ``r`` occurrences among ``n`` words, explain it best; ``score`` is
    ``1000 * a * n / (l * r)`` there, rounded down.  Phrases that a longer one
    covers in every occurrence are left out.  Ties go to the more frequent phrase, then to the first by its bytes.

    Columns other than ``text`` and ``lang`` are not looked at.  A table without words gives no rows.
    """
    texts = documents.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"))
    counts = cut(phrase_counts(texts, longest, least))
    totals = counts.where("words = 0").select("lang", F.col("n").alias("total"))
    parts = counts.where("words > 0").select("lang", F.col("phrase").alias("part"), F.col("n").alias("times"))
    candidates = counts.where("words > 1").select("lang", "words", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("word"))

    inner = F.explode(F.array(F.expr("slice(word, 1, words - 1)"), F.expr("slice(word, 2, words - 1)"))).alias("inner")
    covered = (candidates.where("words > 2").select("lang", "a", inner)
               .groupBy("lang", F.array_join("inner", " ").alias("phrase")).agg(F.max("a").alias("around")))

    cuts = candidates.join(totals, "lang").select("*", F.explode(F.expr("sequence(1, words - 1)")).alias("k")).select(
        "lang", "phrase", "a", F.col("total").alias("n"), "k",
        F.array_join(F.expr("slice(word, 1, k)"), " ").alias("left"), F.array_join(F.expr("slice(word, k + 1, words - k)"), " ").alias("right"))
    cuts = (cuts.join(parts.select("lang", F.col("part").alias("left"), F.col("times").alias("l")), ["lang", "left"])
            .join(parts.select("lang", F.col("part").alias("right"), F.col("times").alias("r")), ["lang", "right"]))
    # Decimals of 38 digits: the products outgrow 64 bits.
    score = F.expr("(1000 * cast(a as decimal(17)) * cast(n as decimal(17))) div (cast(l as decimal(19)) * cast(r as decimal(19)))")
    best = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    kept = best.join(covered, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (100 * F.col("around") < SHARE * F.col("a")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    return (kept.withColumn("rank", rank).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def document_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The strongest phrases of each language over all documents."""
    return collocations(spark.read.parquet(f"{tables}/documents.parquet"))
