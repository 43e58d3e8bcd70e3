"""K-means over a table of points, seeded with given centres.

Each round is one distributed pass: every task assigns its points to the
nearest centre with vectorised numpy over Arrow batches and emits one partial
(count, sums) row per centre; Spark adds the partials up.  Only the k new
centres come back to the driver.  The points are checkpointed once, so the
rounds do not recompute their lineage.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Distances that a task holds at once.
DISTANCES_AT_ONCE = 4_000_000
PARTIAL_SCHEMA = "c bigint, n bigint, slat double, slng double, moved bigint"


def _partial_sums(ids: np.ndarray, clat: np.ndarray, clng: np.ndarray, before):
    """A ``mapInPandas`` function: per-centre counts and coordinate sums of a task's points,
    and how many of them had another centre ``before``, given the centres then (None: all).

    Ties go to the lower centre id: ids are sorted and ``argmin`` keeps the
    first minimum.
    """
    def closest(lat, lng, to_lat, to_lng):
        step = max(1, DISTANCES_AT_ONCE // max(1, len(to_lat)))
        parts = [np.argmin(np.sqrt((lat[k : k + step] - to_lat[None, :]) ** 2 + (lng[k : k + step] - to_lng[None, :]) ** 2), axis=1)
                 for k in range(0, len(lat), step)]
        return np.concatenate(parts) if parts else np.zeros(0, dtype=np.int64)

    def run(batches):
        n = np.zeros(len(ids), dtype=np.int64)
        slat = np.zeros(len(ids))
        slng = np.zeros(len(ids))
        moved = np.zeros(len(ids), dtype=np.int64)
        for b in batches:
            lat = b["lat"].to_numpy(dtype=float)[:, None]
            lng = b["lng"].to_numpy(dtype=float)[:, None]
            k = closest(lat, lng, clat, clng)
            changed = np.ones(len(k), bool) if before is None else k != closest(lat, lng, *before)
            moved += np.bincount(k[changed], minlength=len(ids))
            n += np.bincount(k, minlength=len(ids))
            slat += np.bincount(k, weights=lat[:, 0], minlength=len(ids))
            slng += np.bincount(k, weights=lng[:, 0], minlength=len(ids))
        hit = n > 0
        yield pd.DataFrame({"c": ids[hit], "n": n[hit], "slat": slat[hit], "slng": slng[hit], "moved": moved[hit]})
    return run


def kmeans(points: DataFrame, seeds, lat: str = "lat", lng: str = "lng", max_rounds: int = 50):
    """Lloyd's k-means with Euclidean distance on (lat, lng).

    ``seeds`` is ``[(id, lat, lng)]``.  A round assigns every point to the
    nearest centre (ties to the lower id) and moves each centre to the mean
    of its points; a centre with no points stays.  Rounds repeat until no
    assignment changes or ``max_rounds``.  Returns ``(centres, counts,
    rounds)`` with ``centres`` as ``{id: (lat, lng)}`` and ``counts`` as the
    points assigned in the last round.

    Each pass also assigns its points to the centres of the round before, and
    counts those that changed; so the order in which sums are added up has no
    say in when to stop.
    """
    pts = points.select(F.col(lat).cast("double").alias("lat"), F.col(lng).cast("double").alias("lng")).checkpoint()
    centres = {cid: (clat, clng) for cid, clat, clng in seeds}
    previous = None
    counts: dict = {}
    rounds = 0
    for rounds in range(1, max_rounds + 1):
        order = sorted(centres)
        ids = np.array(order, dtype=np.int64)
        clat = np.array([centres[c][0] for c in order], dtype=float)
        clng = np.array([centres[c][1] for c in order], dtype=float)
        agg = (pts.mapInPandas(_partial_sums(ids, clat, clng, previous), PARTIAL_SCHEMA)
               .groupBy("c").agg(F.sum("slat").alias("slat"), F.sum("slng").alias("slng"),
                                 F.sum("n").alias("n"), F.sum("moved").alias("moved"))
               .collect())
        stats = {r["c"]: (r["n"], r["slat"], r["slng"]) for r in agg}
        counts = {c: v[0] for c, v in stats.items()}
        if not sum(r["moved"] for r in agg):
            break
        previous = (clat, clng)
        centres = dict(centres)
        for c, (n, slat, slng) in stats.items():
            centres[c] = (slat / n, slng / n)
    return centres, counts, rounds
