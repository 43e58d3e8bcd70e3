"""Stretches of text that repeat with a fixed period, found tile by tile, and their removal.

A run is a stretch of words that repeats its first ``period`` words four times or
more, and that no neighbouring word extends.  The period is the smallest one.

1. Periods are handled by octaves: 1, 2 to 3, 4 to 7 and so on.  A run of an
   octave holds several multiples of the octave's smallest period.  These are its
   boundaries.  Where the words after a boundary come again one period later, the
   stretch around it is cut out as a tile.  Tiles overlap.
2. Tiles are dealt out and solved alone.  The Z-function from a boundary gives for
   every period how far the text repeats itself.  Boundaries inside stretches known by then need none.
3. The intervals found are shuffled by text and period.  Those that overlap by a
   period or more are one run.

Only tiles, and texts that have some, are shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastleg.llm.connected import cut

#: Repetitions that make a run, and its least words.
REPEATS = 4
LEAST = 6
#: Equal words after a boundary that make a stretch worth a tile, at least.
ALIKE = 5
#: Boundaries that share a tile, and the words that one spans at least.
BOUNDARIES = 16
SPAN = 1024
#: Words that are searched at once; a longer text is searched whole.
WORDS_AT_ONCE = 1_000_000
TILES = "array<struct<start:int,step:int,boundaries:array<int>,periods:array<int>,words:array<int>>>"
INTERVALS = "array<struct<start:int,end:int,period:int>>"
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def needed(period: np.ndarray, step: int) -> np.ndarray:
    """Words that repeat after the first boundary in a run of this period, at least."""
    return np.maximum(LEAST, REPEATS * period) - step + 1 - period


def starts_of_runs(words: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Boundaries, multiples of ``step``, and periods from ``step`` to ``2 * step - 1`` with which the text may repeat there."""
    room = -len(words) % step + 6 * step + LEAST
    words = np.append(words, np.arange(-room, 0) - 2**30)  # each of them unlike any other
    rows = words[: len(words) // step * step].reshape(-1, step)
    row, more = np.nonzero(rows[1:] == rows[:-1, :1])
    at, period = row * step, step + more
    for ahead in range(1, ALIKE):
        same = words[at + ahead] == words[at + period + ahead]
        at, period = at[same], period[same]
    for part in (1, 2, 4):  # the rest is compared at a few places
        ahead = np.maximum(0, needed(period, step) // part - 1)
        same = words[at + ahead] == words[at + period + ahead]
        at, period = at[same], period[same]
    return at, period


def tiles_of(texts: list[str]) -> list[list[dict]]:
    """The tiles of each text."""
    number: dict[bytes, int] = {}
    rows, found = [], [[] for _ in texts]
    for i, text in enumerate(texts):
        rows += [np.array([number.setdefault(w, len(number)) for w in text.encode().split()], dtype=np.int64), np.array([-1 - i])]
    words = np.concatenate(rows)
    ends = np.cumsum([len(r) for r in rows])[1::2] - 1
    step = 1
    while REPEATS * step <= max(len(r) for r in rows):
        places, periods = starts_of_runs(words, step)
        owner = np.searchsorted(ends, places)
        change = np.flatnonzero(np.diff(places // max(BOUNDARIES * step, SPAN)) | np.diff(owner)) + 1
        for own, period in zip(np.split(places, change), np.split(periods, change)) if len(places) else ():
            text = int(np.searchsorted(ends, own[0]))
            first = int(ends[text - 1]) + 1 if text else 0
            low = max(first, int(own[0]) - step - 1)
            tile = words[low : min(int(ends[text]), int(own[-1]) + 2 * (REPEATS * step + LEAST))]
            found[text].append({"start": low - first, "step": step, "boundaries": own - low, "periods": period, "words": tile})
        step *= 2
    return found


def z_function(words: list[int]) -> np.ndarray:
    """For each place, how many words from there on equal those at the start."""
    z, left, right = [0] * len(words), 0, 0
    for i in range(1, len(words)):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < len(words) and words[k] == words[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return np.array(z)


def intervals_of(tile: dict) -> list[dict]:
    """Intervals of the text that repeat with a smallest period of the tile's octave."""
    step, words = tile["step"], np.array(tile["words"])
    boundaries, periods = np.array(tile["boundaries"]), np.array(tile["periods"])
    known = np.zeros(2 * step, dtype=np.int64)  # for each period, up to where its last stretch reaches
    found = []
    for own in np.split(np.arange(len(periods)), np.flatnonzero(np.diff(boundaries)) + 1):
        at, period = int(boundaries[own[0]]), periods[own]
        period = period[known[period] < at + period + needed(period, step)]
        if not len(period):
            continue
        z = z_function(words[at:].tolist())
        period = period[period < len(z)]  # others only seemed to go on, in the text after this one
        period = period[z[period] >= needed(period, step)]
        known[period] = at + period + z[period]
        # A smaller period that reaches over three of these makes them multiples of one smaller still.
        reach = np.maximum.accumulate(np.append(0, np.arange(1, len(z)) + z[1:]))
        for q in period[reach[period - 1] < 3 * period].tolist():
            near = min(at, step + 1)
            unlike = np.flatnonzero((words[at - near : at] != words[at - near + q : at + q])[::-1])
            start = at - (int(unlike[0]) if len(unlike) else near)
            found.append({"start": tile["start"] + start, "end": tile["start"] + int(known[q]), "period": q})
    return found


def tiles(texts: pa.Array) -> pa.Array:
    numbers = pa.list_(pa.int32())
    kind = pa.list_(pa.struct([("start", pa.int32()), ("step", pa.int32()), ("boundaries", numbers), ("periods", numbers), ("words", numbers)]))
    out, some, size = [], [], 0
    for text in texts.to_pylist():
        some.append(text or "")
        size += len(some[-1]) // 4
        if size >= WORDS_AT_ONCE:
            out += tiles_of(some)
            some, size = [], 0
    return pa.array(out + (tiles_of(some) if some else []), kind)


def intervals(tiles: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("period", pa.int32())]))
    return pa.array([intervals_of(t.as_py()) for t in tiles], kind)  # one tile in memory at a time


def collapsed(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """The words that no run repeats, joined by single spaces."""
    out = []
    for text, own in zip(texts.to_pylist(), runs.to_pylist()):
        words = text.encode().split()
        change = np.zeros(len(words) + 1, dtype=np.int64)
        for run in own:
            change[run["start"] + run["period"]] += 1
            change[run["start"] + run["length"]] -= 1
        out.append(b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]).decode())
    return pa.array(out, pa.string())


def stitched(found: DataFrame) -> DataFrame:
    """``(row, runs)`` from intervals ``(row, start, end, period)``: each text's runs by start, then period."""
    order = Window.partitionBy("row", "period").orderBy("start", "end")
    opens = F.col("start") + F.col("period") > F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    runs = (found.withColumn("opens", F.coalesce(opens, F.lit(True)).cast("int")).withColumn("run", F.sum("opens").over(order))
            .groupBy("row", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .withColumn("length", F.col("end") - F.col("start"))
            .where(F.col("length") >= F.greatest(F.lit(LEAST), REPEATS * F.col("period"))))
    return runs.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "length", "period"))).cast(RUNS).alias("runs"))


def without_runs(documents: DataFrame, text: str) -> DataFrame:
    """``documents`` with columns ``runs`` (start, length and period of each, in words) and ``collapsed``, the text without them.

    Of each run its first period stays.  ``collapsed`` has single spaces between
    words.  Null and empty texts have no runs and collapse to the empty text.
    Rows may repeat; other columns pass unread.  Columns already called ``runs`` or ``collapsed`` are replaced.
    """
    columns = [c for c in documents.columns if c not in ("runs", "collapsed")]
    none = F.array().cast(RUNS)
    # Marked as not deterministic, a function is called once for each row.
    given = (documents.select(F.struct(*columns).alias("given"), F.coalesce(F.col(text), F.lit("")).alias("body"))
             .withColumn("tiles", F.arrow_udf(tiles, TILES).asNondeterministic()("body")))
    words = F.array_remove(F.split("body", "[ \\t-\\r]+"), "")
    plain = given.where("size(tiles) = 0").select("given.*", none.alias("runs"), F.array_join(words, " ").alias("collapsed"))

    some = cut(given.where("size(tiles) > 0").withColumn("row", F.monotonically_increasing_id()))
    dealt = some.select("row", F.explode("tiles").alias("tile")).repartition("row", "tile.start", "tile.step")
    found = dealt.select("row", F.explode(F.arrow_udf(intervals, INTERVALS).asNondeterministic()("tile")).alias("found")).select("row", "found.*")
    repeating = some.select("row", "given", "body").join(stitched(found), "row", "left").withColumn("runs", F.coalesce("runs", none))
    return plain.unionByName(repeating.select("given.*", "runs", F.arrow_udf(collapsed, "string")("body", "runs").alias("collapsed")))


def summaries(found: DataFrame) -> DataFrame:
    """Per document its runs in numbers and digests; ``found`` is what :func:`without_runs` returns."""
    # Quotients of numbers below 2**26 are equal as doubles only if they are equal.
    best = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("less"), r["start"], r["period"], r["length"])))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "runs", "collapsed", best.alias("best")).select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.when(F.col("n_runs") > 0, F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

