"""Removal of passages that occur more than once anywhere in the corpus.

A byte goes if it lies in a string of ``WINDOW`` bytes that also starts at
another place.  All suffixes of the corpus would be too many to sort.  But equal
strings hold equal parts, so each start is filed under one part of its string:
the one with the smallest hash.  Starts that follow each other mostly share it
and make a range.

1. Ranges are sorted by the hash of that part and of all they cover.  Parts that
   occur once rule out their starts.  Ranges that occur twice are repeats as a
   whole, which settles the inside of every copy.
2. For ranges that are only partly alike, at the ends of repeats, the suffixes at
   all their starts are sorted by prefix hash, and neighbours are compared byte by byte.

Hashes of any stretch come from polynomial prefix hashes in constant time.
Equal texts are handled once.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 200
#: Length of the part that a start is filed under.
PART = 100
#: Bytes of text hashed at once, and bytes of text whose ranges are sorted in one task.
BYTES_AT_ONCE = 2_000_000
BYTES_A_BUCKET = 32_000_000
BASE = 0x9E3779B97F4A7C15
#: What a range turned out to be: a repeat as a whole, or one to look at start by start.
REPEAT, OPEN = 1, 2
ENTRY = np.dtype([("part", "<i8"), ("whole", "<i8"), ("text", "<i4"), ("start", "<i4"), ("more", "u1")])
LETTERS = np.random.default_rng(5).integers(0, 2**64, 256, dtype=np.uint64)


@lru_cache(maxsize=2)
def powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base, and of its inverse, up to ``2**bits``, all modulo 2**64."""
    out = []
    for base in (BASE, pow(BASE, -1, 2**64)):
        row = np.full((1 << bits) + 1, base, dtype=np.uint64)
        row[0] = 1
        out.append(np.multiply.accumulate(row))
    return out[0], out[1]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads what the low bits of a polynomial hash lack."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Hashes:
    """Prefix hashes of a byte string."""

    def __init__(self, data: np.ndarray):
        up, self.down = powers(max(16, len(data).bit_length()))
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(LETTERS[data] * up[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.down[start])

    def all_of(self, size: int) -> np.ndarray:
        """Hashes of the stretches of one size at every place."""
        return mixed((self.sums[size:] - self.sums[:-size]) * self.down[: len(self.sums) - size])


def ranges(texts: list[bytes]) -> np.ndarray:
    """Entries of all ranges of starts."""
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    if len(data) < WINDOW:
        return np.empty(0, ENTRY)
    size = np.array([len(t) for t in texts])
    first = np.cumsum(size) - size
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), size)
    hashes = Hashes(data)
    part = hashes.all_of(PART)
    low = np.uint64(0xFFFFFFFF)
    least, width, goal = (part & ~low) | np.arange(len(part), dtype=np.uint64), 1, WINDOW - PART + 1
    while 2 * width <= goal:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: len(least) - goal + width], least[goal - width :])
    start = np.flatnonzero(owner[: len(least)] == owner[WINDOW - 1 : WINDOW - 1 + len(least)])
    if not len(start):
        return np.empty(0, ENTRY)
    at = (least[start] & low).astype(np.int64)
    opens = np.flatnonzero(np.append(True, (np.diff(at) != 0) | (np.diff(start) != 1)))
    last = start[np.append(opens[1:], len(start)) - 1]
    start, at = start[opens], at[opens]
    out = np.empty(len(start), ENTRY)
    out["part"] = part[at].view(np.int64)
    place = ((at - start) * 256 + (last - start)).astype(np.uint64)
    out["whole"] = mixed(hashes.of(start, last + WINDOW) + place * np.uint64(BASE)).view(np.int64)
    out["text"] = owner[start]
    out["start"] = start - first[out["text"]]
    out["more"] = last - start
    return out


def settle(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What can be told of each entry from those given, and whether it is the first of its part."""
    order = np.lexsort((entries["whole"], entries["part"]))
    part, whole = entries["part"][order], entries["whole"][order]
    new_part = np.append(True, part[1:] != part[:-1])[: len(part)]
    new_whole = new_part | np.append(True, whole[1:] != whole[:-1])[: len(part)]
    group = np.cumsum(new_whole) - 1
    alike = np.bincount(group)[group] if len(group) else group
    parts = np.cumsum(new_part) - 1
    kinds = np.bincount(parts, new_whole)[parts] if len(parts) else parts
    # Of ranges that are repeats, one of each kind is looked at too, if partly alike ones may match it.
    state = np.where(alike > 1, REPEAT, 0) + np.where((kinds > 1) & new_whole, OPEN, 0)
    found, first = np.zeros(len(entries), np.int8), np.zeros(len(entries), bool)
    found[order], first[order] = state, new_part
    return found, first


def told(entries: np.ndarray, state: np.ndarray, keys: np.ndarray) -> dict:
    """The settled entries, as columns."""
    some = state > 0
    own = entries[some]
    return {"key": pa.array(keys[own["text"]], pa.binary()), "start": pa.array(own["start"]), "more": pa.array(own["more"].astype(np.int32)),
            "state": pa.array(state[some].astype(np.int32))}


def chunks(batches):
    """Keys and texts of about BYTES_AT_ONCE bytes together."""
    keys, texts, size = [], [], 0
    for batch in batches:
        for key, text in zip(batch["key"], batch["body"]):
            keys.append(key.as_py())
            texts.append(text.as_py())
            size += len(texts[-1])
            if size >= BYTES_AT_ONCE:
                yield keys, texts
                keys, texts, size = [], [], 0
    if keys:
        yield keys, texts


def alike_ranges(texts: DataFrame, buckets: int) -> DataFrame:
    """``(key, start, more, state)`` of all ranges that are repeats or may hold some."""

    def filed(batches):
        for turn, (keys, bodies) in enumerate(chunks(batches)):
            entries = ranges(bodies)
            state, first = settle(entries)
            # What this task can tell needs no meeting with others; of each part, one entry goes to meet them.
            away = np.concatenate([entries[first], entries[state > 0]])
            known = np.append(np.zeros(first.sum(), np.int8), state[state > 0])
            bucket = np.where(known > 0, -1 - (np.arange(len(away)) // 4096 + turn) % buckets, away["part"] % buckets)
            order = np.argsort(bucket, kind="stable")
            for some in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
                if len(some):
                    own, rows = np.unique(away["text"][some], return_inverse=True)
                    sent = away[some]
                    sent["text"] = rows
                    yield pa.RecordBatch.from_pydict({
                        "bucket": pa.array([int(bucket[some[0]])], pa.int32()), "keys": pa.array([b"".join(keys[k] for k in own)], pa.binary()),
                        "entries": pa.array([b"".join(sent[name].tobytes() for name in ENTRY.names)], pa.binary()),
                        "known": pa.array([known[some].tobytes()], pa.binary())})

    def met(table: pa.Table) -> pa.Table:
        keys, entries, known, before = [], [], [], 0
        for k, e, s in zip(table["keys"], table["entries"], table["known"]):
            raw, n, at = e.as_py(), len(s.as_py()), 0
            own = np.empty(n, ENTRY)
            for name in ENTRY.names:
                own[name] = np.frombuffer(raw, ENTRY[name], n, at)
                at += n * ENTRY[name].itemsize
            own["text"] += before
            keys.append(k.as_py())
            before += len(keys[-1]) // 16
            entries.append(own)
            known.append(np.frombuffer(s.as_py(), np.int8))
        joined, names = b"".join(keys), np.empty(before, object)
        names[:] = [joined[k : k + 16] for k in range(0, len(joined), 16)]
        every, state = np.concatenate(entries), np.concatenate(known)
        return pa.table(told(every, state if state.any() else settle(every)[0], names))

    sent = texts.select("key", "body", "copies").mapInArrow(filed, "bucket int, keys binary, entries binary, known binary")
    return sent.groupBy("bucket").applyInArrow(met, "key binary, start int, more int, state int")


def partial_repeats(texts: DataFrame, found: DataFrame, buckets: int) -> DataFrame:
    """``(key, start, more)``: runs of starts that are repeats, within ranges that are only partly alike."""

    def cut_out(batches):
        for batch in batches:
            out = {name: [] for name in ("part", "key", "start", "piece")}
            for key, body, own in zip(batch["key"], batch["body"], batch["ranges"]):
                text = body.as_py()
                spans = sorted({(r["start"], r["more"]) for r in own.as_py() if r["state"] & OPEN})
                for start, more in spans:
                    piece = text[start : start + more + WINDOW]
                    entry = ranges([piece])
                    out["part"].append(int(entry["part"][0]))
                    out["key"].append(key.as_py())
                    out["start"].append(start)
                    out["piece"].append(piece)
            yield pa.RecordBatch.from_arrays([pa.array(out["part"], pa.int64()), pa.array(out["key"], pa.binary()), pa.array(out["start"], pa.int32()),
                                              pa.array(out["piece"], pa.binary())], list(out))

    def sort_suffixes(table: pa.Table) -> pa.Table:
        pieces = table["piece"].to_pylist()
        data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        size = np.array([len(p) for p in pieces])
        count = size - WINDOW + 1
        owner = np.repeat(np.arange(len(pieces)), count)
        step = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        start = np.repeat(np.cumsum(size) - size, count) + step
        prefix = Hashes(data).of(start, start + WINDOW)
        order = np.argsort(prefix, kind="stable")
        same = np.flatnonzero(prefix[order][1:] == prefix[order][:-1])
        views = np.lib.stride_tricks.sliding_window_view(data, WINDOW)
        for k in range(0, len(same), 10_000):  # equal hashes are taken for equal strings only after a look at both
            some = same[k : k + 10_000]
            differs = (views[start[order[some]]] != views[start[order[some + 1]]]).any(axis=1)
            same[k : k + 10_000][differs] = -1
        same = same[same >= 0]
        repeat = np.zeros(len(owner), bool)
        repeat[order[same]] = repeat[order[same + 1]] = True
        at = np.flatnonzero(repeat)
        opens = np.flatnonzero(np.append(True, (np.diff(at) != 1) | (np.diff(owner[at]) != 0))[: len(at)])
        last = at[np.append(opens[1:], len(at)) - 1] if len(at) else at
        at = at[opens]
        begin = table["start"].to_numpy()[owner[at]] + step[at]
        return pa.table({"key": table["key"].take(pa.array(owner[at])), "start": pa.array(begin.astype(np.int32)), "more": pa.array((last - at).astype(np.int32))})

    open_ones = found.where(F.exists("ranges", lambda r: r["state"].bitwiseAND(OPEN) > 0))
    pieces = texts.join(open_ones, "key").select("key", "body", "copies", "ranges").mapInArrow(cut_out, "part long, key binary, start int, piece binary")
    return pieces.groupBy(F.pmod("part", F.lit(buckets)).alias("bucket")).applyInArrow(sort_suffixes, "key binary, start int, more int")


def keyed(documents: DataFrame) -> DataFrame:
    """``(doc_id, body, key)``: the bytes of each text, and their digest."""
    bodies = documents.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("body"))
    return bodies.withColumn("key", F.coalesce(F.unhex(F.md5("body")), F.lit(b"")))


def clean_texts(rows: DataFrame) -> DataFrame:
    """``(key, kept, n_bytes, n_removed, n_spans)`` of each different text in ``rows``, which has ``key`` and ``body``."""
    volume = rows.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    buckets = 1 + volume // BYTES_A_BUCKET
    # All three uses read the same columns and none filters the texts, so Spark shuffles them once.
    texts = rows.groupBy("key").agg(F.first("body").alias("body"), F.count("*").alias("copies"))
    found = alike_ranges(texts, buckets).groupBy("key").agg(F.collect_set(F.struct("start", "more", "state")).alias("ranges"))
    partly = partial_repeats(texts, found, 4 * buckets).groupBy("key").agg(F.collect_set(F.struct("start", "more")).alias("runs"))

    def remove(batches):
        for batch in batches:
            out = {name: [] for name in ("key", "kept", "n_bytes", "n_removed", "n_spans")}
            for key, body, copies, whole, runs in zip(*(batch[c] for c in ("key", "body", "copies", "ranges", "runs"))):
                text = np.frombuffer(body.as_py(), np.uint8)
                change = np.zeros(len(text) + 1, np.int32)
                spans = [r for r in whole.as_py() or [] if r["state"] & REPEAT] + (runs.as_py() or [])
                if copies.as_py() > 1 and len(text) >= WINDOW:
                    spans = [{"start": 0, "more": len(text) - WINDOW}]
                for r in spans:
                    change[r["start"]] += 1
                    change[r["start"] + r["more"] + WINDOW] -= 1
                gone = np.cumsum(change[:-1]) > 0
                out["key"].append(key.as_py())
                out["kept"].append(text[~gone].tobytes())
                out["n_bytes"].append(len(text))
                out["n_removed"].append(int(gone.sum()))
                out["n_spans"].append(int(np.count_nonzero(np.diff(np.append(False, gone).astype(np.int8)) == 1)))
            yield pa.RecordBatch.from_arrays([pa.array(out["key"], pa.binary()), pa.array(out["kept"], pa.binary()),
                                              *(pa.array(out[c], pa.int64()) for c in ("n_bytes", "n_removed", "n_spans"))], list(out))

    whole = texts.join(found, "key", "left").join(partly, "key", "left").select("key", "body", "copies", "ranges", "runs")
    return whole.mapInArrow(remove, "key binary, kept binary, n_bytes long, n_removed long, n_spans long")


def without_repeats(documents: DataFrame) -> DataFrame:
    """``(doc_id, kept, n_bytes, n_removed, n_spans)`` of every row: the bytes that are left, and what was removed.

    A null text is empty.  Of repeated texts of WINDOW bytes or more nothing is
    left.  ``kept`` is binary, as a cut may go through a character.
    """
    rows = keyed(documents)
    return rows.select("doc_id", "key").join(clean_texts(rows), "key").drop("key")


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, how much of it occurs elsewhere too, and a digest of the rest."""
    rows = keyed(spark.read.parquet(f"{tables}/documents.parquet"))
    digests = clean_texts(rows).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")  # before the join, which moves less so
    return rows.select("doc_id", "key").join(digests, "key").drop("key")
