"""Rules against a plain reading of them; trust against the solution of its equation."""

import numpy as np
from pyspark.sql import functions as F

from lastleg.llm import urls
from tests.conftest import tables


def slow(url):
    if url is None or "://" not in url:
        return "", "", None, None
    rest = url.split("://", 1)[1]
    cut = lambda s, marks: s[: min([s.find(m) for m in marks if m in s] or [len(s)])]
    raw = cut(rest, "/?#")
    host, path = "".join(c.lower() if c.isascii() else c for c in raw), cut(rest[len(raw):], "?#")
    fits = [(len(h + p), h + p, v) for v, h, p in urls.RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


def test_rules(spark):
    odd = [None, "", "no host/net/", "HTTP://A.Example.NET/en/x?y=/de/", "http://example.net/en", "http://net", "http://net/", "x://y://z/net/",
           "https://anet/", "http://É.org/fr/#", "http://example.com/de/a\nb", "http://?q", "://"]
    df = spark.createDataFrame([(k, u, None, 1) for k, u in enumerate(odd)], "page_id long, url string, html string, host int")
    pages = spark.read.parquet(tables("odd") + "/pages.parquet").select("page_id", "url", "html", F.lit(1).alias("host"))
    for source in (df, pages):
        want = {r.page_id: slow(r.url) for r in source.collect()}
        got = urls.judge(source).collect()
        assert len(got) == source.count()
        for r in got:
            host, path, rule, verdict = want[r.page_id]
            assert (r.host, r.path, r.rule) == (host, path, rule)
            assert r.verdict == verdict if rule else r.verdict in ("allow", "block")
    assert urls.judge(df.limit(0)).collect() == []


def test_trust_and_distrust_spread(spark):
    # Hosts made up for the test: good links to near, near to far; shill links to bad.
    links = {"http://good.example.net/en/": ["near.io"], "http://near.io/": ["far.io"], "http://shill.io/": ["bad.net", "near.io"],
             "http://bad.net/": ["near.io"], "http://far.io/": [], "http://alone.io/": []}
    rows = [(k, u, "".join(f'<a class=x HREF="https://{h}/p">x</a>' for h in to)) for k, (u, to) in enumerate(links.items())]
    got = {r.host: r for r in urls.judge(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {h: r.verdict for h, r in got.items()} == {
        "good.example.net": "allow", "near.io": "allow", "far.io": "allow", "shill.io": "block", "bad.net": "block", "alone.io": "allow"}


def test_rank_solves_the_equation(spark):
    rng = np.random.default_rng(2)
    edges = {(int(a), int(b)): float(w) for a, b, w in rng.integers(1, 12, (40, 3)) if a != b}
    step = np.zeros((12, 12))
    for (a, b), w in edges.items():
        step[b, a] = w
    step /= np.maximum(step.sum(axis=0), 1e-9)
    start = np.zeros(12)
    start[[1, 2]] = 1
    rank = np.linalg.solve(np.eye(12) - urls.DAMPING * step, (1 - urls.DAMPING) * start)
    links = spark.createDataFrame([(str(a), str(b), w) for (a, b), w in edges.items()], "source string, target string, weight double")
    got = {int(r.host): r["rank"] for r in urls.spread(links, spark.createDataFrame([("1",), ("2",)], "host string")).collect()}
    assert np.allclose([got.get(k, 0) for k in range(12)], rank, rtol=0.01)


def test_trust_reaches_the_end_of_long_chains(spark):
    links = spark.createDataFrame([(f"h{k}", f"h{k + 1}", 1) for k in range(30)], "source string, target string, weight long")
    got = {r.host: r["rank"] for r in urls.spread(links, spark.createDataFrame([("h0",)], "host string")).collect()}
    assert len(got) == 31
    assert np.allclose([got[f"h{k}"] for k in range(31)], 0.15 * urls.DAMPING ** np.arange(31), rtol=1e-6)
