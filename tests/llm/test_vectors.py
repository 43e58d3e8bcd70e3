"""Links and groups against all pairs."""

import numpy as np
import pytest

from lastleg.llm import vectors
from tests.conftest import tables


def slow(rows):
    fit = [(k, np.array(v, dtype=np.float64)) for k, v in rows if k is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    out = {k: (0, k, True) for k, _ in rows}
    if not fit:
        return out
    label = {k: k for k, _ in fit}
    near = {a: [b for b, y in fit if b != a and len(x) == len(y) and (x / np.linalg.norm(x)) @ (y / np.linalg.norm(y)) >= 0.9] for a, x in fit}
    changed = True
    while changed:
        fresh = {a: min([label[a], *(label[b] for b in near[a])]) for a in near}
        changed, label = fresh != label, fresh
    return out | {a: (len(near[a]), label[a], label[a] == a) for a in near}


@pytest.mark.parametrize("block,piece", [(8192, 1024), (60, 16)])
def test_made_vectors(spark, monkeypatch, block, piece):
    monkeypatch.setattr(vectors, "BLOCK", block)
    monkeypatch.setattr(vectors, "PIECE", piece)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 40))
    rows = [(k, (centres[k % 6] + rng.normal(size=40) * rng.choice([0.1, 0.3, 0.5])).astype(np.float32).tolist()) for k in range(300)]
    rows += [(300 + k, rows[5][1]) for k in range(50)] + [(400, [2 * x for x in rows[5][1]]), rows[7]]
    rows += [(500, None), (501, []), (502, [0.0] * 40), (503, [float("nan")] * 40), (504, [float("inf")] + [1.0] * 39), (505, [None] + [1.0] * 39),
             (506, [1.0, 2.0]), (507, [2.0, 4.0]), (508, [1e-30, 2e-30]), (509, [1e30, 2.1e30])]
    df = spark.createDataFrame([(k, v, k) for k, v in rows], "vec_id long, embedding array<float>, id long")
    got = vectors.near_duplicates(df).collect()
    assert len(got) == len({k for k, _ in rows})
    assert {r.vec_id: tuple(r)[1:] for r in got} == slow(list(dict(rows).items()))


def test_tables(spark):
    source = [tuple(r)[:2] for r in spark.read.parquet(tables("odd") + "/embeddings.parquet").collect()]
    assert {r.vec_id: tuple(r)[1:] for r in vectors.embedding_groups(spark, tables("odd")).collect()} == slow(list(dict(source).items()))
    assert vectors.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
