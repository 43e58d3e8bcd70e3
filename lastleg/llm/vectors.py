"""Near-duplicate embeddings, compared in tiles with their principal axes first.

Vectors are turned so that the axes along which they differ most come first.
Unit vectors with a cosine of ``least`` are at most ``sqrt(2 - 2 * least)``
apart, so only vectors in neighbouring cells of the leading axes can link.
Cells are cut into blocks of bounded size, and each two blocks that may hold
links make a tile, compared in one task.

Within a tile, products are summed axis by axis, leading ones first.  What the
remaining axes can add is at most the product of the two vectors' remaining
lengths; a pair that can't reach the threshold is given up there.

Equal vectors are compared once and counted as many.  A tile returns the number
of links of each vector and one tie to its group, never the pairs.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastleg.llm.connected import components, cut

LEAST = 0.9
#: Vectors in a block, and rows and columns that are multiplied at once.
BLOCK = 8192
PIECE = 1024
#: Leading axes that make cells, and numbers of axes after which pairs are given up.
CELL_AXES = 2
STOPS = (8, 16, 32)


def matrix(column) -> np.ndarray:
    """A column of equally long arrays as unit row vectors in double precision."""
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = np.asarray(whole.flatten().to_numpy(zero_copy_only=False), dtype=np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # keeps squares of very large and very small numbers in range
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """Orthogonal axes as columns, the one with the largest spread over all vectors first."""

    def summed(batches):
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                rows = matrix(batch.column(0))
                total += rows.T @ rows
        a, b = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(a.ravel()), pa.array(b.ravel()), pa.array(total.ravel())], ["a", "b", "x"])

    moments = np.zeros((size, size))
    for a, b, x in vectors.select("vector").mapInArrow(summed, "a long, b long, x double").groupBy("a", "b").agg(F.sum("x")).collect():
        moments[a, b] = x
    return np.linalg.eigh(moments)[1][:, ::-1].copy()


def linked_pairs(left: np.ndarray, right: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs with a cosine of ``least`` or more."""
    size, done, slack = left.shape[1], 0, 1e-9
    i = j = total = None
    for stop in [s for s in STOPS if s < size] + [size]:
        if i is None:  # whole matrices until few pairs are left
            more = left[:, done:stop] @ right[:, done:stop].T
            total = more if total is None else total + more
        else:
            total = total + np.einsum("ij,ij->i", left[i, done:stop], right[j, done:stop])
        done = stop
        rest = np.sqrt((left[:, done:] ** 2).sum(axis=1)), np.sqrt((right[:, done:] ** 2).sum(axis=1))
        if i is None:
            possible = total + np.multiply.outer(*rest) >= least - slack
            if done == size or np.count_nonzero(possible) < possible.size // 20:
                i, j = np.nonzero(possible)
                total = total[i, j]
        else:
            possible = total + rest[0][i] * rest[1][j] >= least - slack
            i, j, total = i[possible], j[possible], total[possible]
        if i is not None and not len(i):
            break
    exact = total >= least
    return i[exact], j[exact]


def grouped(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` items, the smallest one that the ties ``a``-``b`` lead to."""
    label = np.arange(size)
    while True:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        if (low == high).all():
            return label
        np.minimum.at(label, high, low)
        while (label[label] != label).any():
            label = label[label]


def compare(rows: pa.Table, axes: np.ndarray, least: float) -> pa.Table:
    """``(id, root, links)`` of the vectors of a tile that have links in it.

    A tile has one block, compared with itself, or two, compared with each other.
    """
    rows = rows.sort_by("id")
    ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
    turned, second = matrix(rows["vector"]) @ axes, rows["second"].to_numpy(zero_copy_only=False)
    first, other = np.flatnonzero(~second), np.flatnonzero(second)
    alone = not len(other)
    other = first if alone else other
    links, ties = np.zeros(len(ids), dtype=np.int64), []
    for at in range(0, len(first), PIECE):
        for to in range(at if alone else 0, len(other), PIECE):
            x, y = first[at : at + PIECE], other[to : to + PIECE]
            i, j = linked_pairs(turned[x], turned[y], least)
            a, b = x[i], y[j]
            if alone and at == to:
                a, b = a[a < b], b[a < b]
            if len(a):
                links += np.bincount(a, copies[b], len(ids)).astype(np.int64) + np.bincount(b, copies[a], len(ids)).astype(np.int64)
                label = grouped(len(ids), a, b)
                tied = np.flatnonzero(label != np.arange(len(ids)))
                ties.append((tied, label[tied]))
    label = grouped(len(ids), *map(np.concatenate, zip(*ties))) if ties else np.arange(len(ids))
    has = links > 0
    return pa.table({"id": ids[has], "root": ids[label[has]], "links": links[has]})


def links_among(vectors: DataFrame, size: int, least: float) -> DataFrame:
    """``(id, root, links)`` from all tiles; ``vectors`` has ``id``, ``copies`` and ``vector``, all of one size."""
    axes, width = principal_axes(vectors, size), float(np.sqrt(2 - 2 * least)) + 1e-9
    leading = min(CELL_AXES, size)

    @F.arrow_udf("array<int>")
    def cell_of(column: pa.Array) -> pa.Array:
        cells = np.floor(matrix(column) @ axes[:, :leading] / width).astype(np.int32)
        return pa.ListArray.from_arrays(np.arange(len(cells) + 1, dtype=np.int32) * leading, cells.ravel())

    placed = cut(vectors.withColumn("cell", cell_of("vector")))
    counts = placed.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    blocks = counts.select("cell", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    near = F.explode(F.array(*[F.array(*[F.get("cell", k) + step for k, step in enumerate(steps)]) for steps in product((-1, 0, 1), repeat=leading)]))
    meets = blocks.select("cell", "block", near.alias("near")).join(blocks.toDF("near", "partner"), "near")
    own, other = F.concat("cell", F.array("block")), F.concat("near", F.array("partner"))
    tiles = meets.select("cell", "block", F.array_join(F.concat(F.least(own, other), F.greatest(own, other)), " ").alias("tile"), (own > other).alias("second"))
    dealt = placed.join(counts, "cell").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    rows = dealt.join(tiles, ["cell", "block"]).select("tile", "second", "id", "copies", "vector")

    def tile(table: pa.Table) -> pa.Table:
        return compare(table, axes, least)

    return rows.groupBy("tile").applyInArrow(tile, "id long, root long, links long")


def near_duplicates(embeddings: DataFrame, least: float = LEAST) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` of every vector.

    Vectors link at a cosine of ``least`` or more.  Null vectors, those of
    length zero, and those with null or non-finite components link with
    nothing, and vectors only link with others of as many components.  A row
    that is repeated counts once.
    """
    rows = embeddings.select("vec_id", F.col("embedding").alias("vector")).distinct()
    fit = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = rows.where(F.coalesce(fit, F.lit(False)) & F.col("vec_id").isNotNull())
    vectors = cut(usable.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    sizes = [r[0] for r in vectors.select(F.size("vector")).distinct().collect()]
    found = None
    for size in sizes:
        some = links_among(vectors.where(F.size("vector") == size), size, least)
        found = some if found is None else found.unionByName(some)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = cut(found)
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = components(found, "id", "root").withColumnRenamed("node", "id")
    known = vectors.join(links, "id", "left").join(roots, "id", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "id").alias("component_id"))
    joined = usable.join(known, "vector").select("vec_id", "n_links", "component_id")
    others = rows.where(~F.coalesce(fit, F.lit(False)) | F.col("vec_id").isNull()).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return joined.unionByName(others).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Links and groups of all embeddings, whatever their labels."""
    return near_duplicates(spark.read.parquet(f"{tables}/embeddings.parquet"))
