"""Every query that has a SQL statement of its result matches it, on the
regular sample tables and on the small tables with nulls and repeated rows."""

import importlib
import os
import re

import pytest

from lastleg.plans.sql import load_checks
from lastleg.sources.tables import TABLE_NAMES

from .compare import assert_same, duck
from .conftest import tables

PLAN_MODULES = ["orders", "riders", "pings", "shipments", "tickets", "reports", "geo", "kpis", "workload", "tracks", "delays"]


MODULES = [f"lastleg.plans.{m}" for m in PLAN_MODULES] + ["lastleg.sinks.history", "lastleg.sinks.ledger", "lastleg.streaming.alerts"]


def query_function(name):
    for mod in MODULES:
        try:
            m = importlib.import_module(mod)
        except ImportError:
            continue
        fn = getattr(m, name, None)
        if fn is not None and getattr(fn, "__module__", None) == m.__name__:
            return fn
    raise LookupError(name)


def key_of(sql: str):
    m = re.search(r"^-- key: (.*)$", sql, re.M)
    return [k.strip() for k in m.group(1).split(",")] if m else None


CHECKS = load_checks()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CHECKS))
def test_query_matches_sql(spark, name, scale):
    folder = tables(scale)
    if not all(os.path.exists(os.path.join(folder, f"{t}.parquet")) for t in TABLE_NAMES):
        pytest.skip(f"no tables in {folder}")
    sql = CHECKS[name]
    df = query_function(name)(spark, folder)
    assert_same(df, duck(folder), sql, key_of(sql))
