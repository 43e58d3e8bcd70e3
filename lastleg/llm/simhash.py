"""SimHash near-duplicates, found through a generalised pigeonhole search.

A text's fingerprint has a bit set where over half of its word shingles' hashes
have it.  Texts link when their fingerprints differ in few bits.

The 64 bits are dealt into parts, correlated bits together.  If two
fingerprints differ in at most ``distance`` bits, then for any thresholds that
sum to ``distance - parts + 1`` some part differs in no more bits than its own
threshold allows (-1: the part is not searched).  A dynamic programme over
candidate counts, taken from all fingerprints, picks the number of parts and
the thresholds.  Fingerprints that agree on a searched part are compared in
full.

Where very many different fingerprints share a part's value, they are not
compared in pairs.  Each is filed under every value half the distance away, and
those that meet there are tied to one of them: the same groups come out, with a
fixed number of rows for each fingerprint.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lastleg.llm.connected import components, cut

BITS = 64
SEED = 42
#: Texts whose shingles are counted at once.
TEXTS_AT_ONCE = 256
#: Numbers of parts that are weighed against each other.
PART_COUNTS = (2, 3, 4)
#: Which bits each byte value has set.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def shingle_hashes(text: str, words: int) -> list[int]:
    """XXH64 of each run of ``words`` words, A-Z lower-cased, repeats included; of all words if there are fewer."""
    parts = text.encode().lower().split()
    if not parts:
        return []
    line, digest = b" ".join(parts), xxhash.xxh64_intdigest
    if len(parts) <= words:
        return [digest(line, SEED)]
    ends = np.cumsum([len(p) + 1 for p in parts])
    starts = np.append(0, ends[: len(parts) - words]).tolist()
    return [digest(line[a:b], SEED) for a, b in zip(starts, (ends[words - 1 :] - 1).tolist())]


def fingerprints_of(texts: list[str | None], words: int) -> np.ndarray:
    """The fingerprint of each text as a signed 64-bit integer; zero for texts without words."""
    hashes = [shingle_hashes(t or "", words) for t in texts]
    size = np.array([len(h) for h in hashes])
    flat = np.array([x for h in hashes for x in h], dtype="<u8").view(np.uint8).reshape(-1, 8)
    owner = np.repeat(np.arange(len(texts)) * 256, size)
    found = np.zeros((len(texts), 8), dtype=np.uint8)
    for lane in range(8):
        seen = np.bincount(owner + flat[:, lane], minlength=len(texts) * 256).reshape(-1, 256)
        found[:, lane] = np.packbits(2 * (seen @ BYTE_BITS) > size[:, None], axis=1, bitorder="little")[:, 0]
    return found.view("<i8")[:, 0]


def fingerprint(text: str, words: int) -> Column:
    """The SimHash fingerprint of a text column, as a long."""

    @F.arrow_udf("long")
    def computed(column: pa.Array) -> pa.Array:
        texts = column.to_pylist()
        found = [fingerprints_of(texts[i : i + TEXTS_AT_ONCE], words) for i in range(0, len(texts), TEXTS_AT_ONCE)]
        return pa.array(np.concatenate(found), pa.int64())

    return computed.asNondeterministic()(F.col(text))  # so that Spark calls it once for each text


def signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def bit_correlation(prints: DataFrame) -> np.ndarray:
    """Absolute correlation of each two bits over all fingerprints."""

    def counted(batches):
        total = np.zeros((BITS + 1, BITS + 1), dtype=np.int64)
        for batch in batches:
            raw = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(raw, axis=1, bitorder="little")
            bits = np.concatenate([bits, np.ones((len(bits), 1), np.uint8)], axis=1).astype(np.float64)
            total += (bits.T @ bits).astype(np.int64)
        a, b = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel().astype(np.int64)) for x in (a, b, total)], ["a", "b", "n"])

    both = np.zeros((BITS + 1, BITS + 1))
    for a, b, n in prints.mapInArrow(counted, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n")).collect():
        both[a, b] = n
    mean = both[BITS, :BITS] / max(both[BITS, BITS], 1)
    spread = np.sqrt(mean * (1 - mean))
    covariance = both[:BITS, :BITS] / max(both[BITS, BITS], 1) - np.outer(mean, mean)
    return np.abs(covariance) / np.maximum(np.outer(spread, spread), 1e-12)


def deal(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Bits in ``parts`` groups of about equal size, each grown by the bit most correlated with it."""
    free, out = set(range(BITS)), []
    for k in range(parts):
        own = [max(sorted(free), key=lambda b: correlation[b, sorted(free)].sum())]
        free.remove(own[0])
        while len(own) < (BITS + k) // parts:
            own.append(max(sorted(free), key=lambda b: correlation[b, own].sum()))
            free.remove(own[-1])
        out.append(own)
    return out


def flips(bits: list[int], most: int) -> list[int]:
    """Masks that change up to ``most`` of the bits."""
    return [signed(sum(1 << b for b in some)) for n in range(most + 1) for some in combinations(bits, n)]


def allocate(costs: list[dict[int, float]], total: int) -> tuple[float, list[int]]:
    """Thresholds, one for each part, that sum to ``total`` at the least cost."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for reached, (spent, chosen) in best.items():
            for threshold, more in cost.items():
                option = (spent + more, [*chosen, threshold])
                step[reached + threshold] = min(step.get(reached + threshold, option), option)
        best = step
    return best[total]


def pairwise_limit(distance: int) -> int:
    """How many fingerprints may share a part's value and still be compared in pairs.

    Filing one under every value half the distance away takes a row for each.
    A pair comes from both its ends, and from each of up to four parts on which it agrees.
    """
    return len(flips(list(range(BITS)), distance - distance // 2)) // (2 * max(PART_COUNTS))


def search_plan(prints: DataFrame, distance: int) -> list[tuple[int, list[int]]]:
    """``(mask, flips)`` of each part to search, by the cheapest partition and thresholds.

    A threshold costs the rows that it makes: one for each changed value, and one for each comparison there.
    """
    correlation = bit_correlation(prints)
    dealt = {n: deal(correlation, n) for n in PART_COUNTS}
    masks = {(n, k): signed(sum(1 << b for b in bits)) for n in dealt for k, bits in enumerate(dealt[n])}
    values = F.explode(F.array(*[F.struct(F.lit(n).alias("n"), F.lit(k).alias("k"), F.col("print").bitwiseAND(F.lit(m)).alias("value"))
                                 for (n, k), m in masks.items()])).alias("part")
    crowd = pairwise_limit(distance)
    sizes = prints.select(values).groupBy("part.n", "part.k", "part.value").count()
    agreeing = {(r.n, r.k): r.pairs for r in sizes.groupBy("n", "k").agg(
        F.sum(F.col("count").cast("double") * (1 + F.least("count", F.lit(crowd)))).alias("pairs")).collect()}
    options = []
    for n, parts in dealt.items():
        costs = [{-1: 0.0} | {t: len(flips(bits, t)) * agreeing.get((n, k), 0.0) for t in range(distance + 1)}
                 for k, bits in enumerate(parts)]
        cost, thresholds = allocate(costs, distance - n + 1)
        options.append((cost, n, thresholds))
    _, n, thresholds = min(options)
    return [(masks[n, k], flips(dealt[n][k], t)) for k, t in enumerate(thresholds) if t >= 0]


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints ``distance`` or fewer bits apart, directly or over others linked.

    ``prints`` has each fingerprint once, in column ``print``.  No link joins
    fingerprints further apart.
    """
    plan = search_plan(prints, distance)
    near, far = flips(list(range(BITS)), distance // 2), flips(list(range(BITS)), distance - distance // 2)

    def keys(changes: bool) -> DataFrame:
        return prints.select("print", F.explode(F.array(*[
            F.struct(F.lit(k).alias("part"), F.col("print").bitwiseAND(F.lit(mask)).bitwiseXOR(F.lit(change)).alias("value"))
            for k, (mask, masks) in enumerate(plan) for change in (masks if changes else [0])])).alias("key")
        ).select("print", "key.part", "key.value")

    crowds = keys(True).groupBy("part", "value").agg(F.count("*").alias("crowd"))
    probes = cut(keys(True).join(crowds, ["part", "value"]))
    small = F.col("crowd") <= pairwise_limit(distance)
    pairs = (probes.where(small).select("part", "value", F.col("print").alias("a"))
             .join(keys(False).withColumnRenamed("print", "b"), ["part", "value"])
             .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))
             .select("a", "b"))
    around = probes.where(~small).select("print").distinct().select("print", F.posexplode(F.array(*map(F.lit, far))))
    met = around.select("print", F.col("print").bitwiseXOR(F.col("col")).alias("centre"), (F.col("pos") < len(near)).alias("near"))
    tied = (met.groupBy("centre").agg(F.min(F.when(F.col("near"), F.col("print"))).alias("a"), F.collect_set("print").alias("all"))
            .where("a is not null and size(all) > 1").select("a", F.explode("all").alias("b")))
    return pairs.unionByName(tied.where("a != b"))


def groups(rows: DataFrame, distance: int) -> DataFrame:
    """``(print, root, component_id)`` for each fingerprint in ``rows``, which has columns ``doc_id`` and ``print``.

    Fingerprints of one group share ``root``; ``component_id`` is the smallest ``doc_id`` of the group.
    """
    prints = cut(rows.groupBy("print").agg(F.min("doc_id").alias("first")))
    roots = components(near_links(prints.select("print"), distance), "a", "b")
    member = cut(prints.join(roots, prints["print"] == roots["node"], "left")
                 .select("print", "first", F.coalesce("root", "print").alias("root")))
    smallest = member.groupBy("root").agg(F.min("first").alias("component_id"))
    return member.join(smallest, "root").select("print", "root", "component_id")


def near_duplicates(documents: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every row of ``documents``.

    Null and empty texts have fingerprint zero and link like any other.  Other
    columns are not looked at.  ``component_id`` is the smallest ``doc_id``
    among all documents that links lead to, the document's own included.
    """
    rows = cut(documents.select("doc_id", fingerprint("text", words).alias("print")))
    return rows.join(groups(rows, distance), "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(documents: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """``documents`` with one row of each group of near-duplicates: one with the smallest ``doc_id``."""
    rows = cut(documents.select("doc_id", fingerprint("text", words).alias("print")))
    found = groups(rows, distance).select(F.col("print").alias("_print"), F.col("root").alias("_root"), F.col("component_id").alias("_first"))
    return (documents.withColumn("_print", fingerprint("text", words)).join(found, "_print")
            .where(F.col("doc_id").eqNullSafe(F.col("_first"))).dropDuplicates(["_root"]).select(documents.columns))


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints and near-duplicate groups of all documents: three-word shingles, two bits apart at most."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
