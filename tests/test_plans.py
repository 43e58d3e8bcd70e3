"""Plan shape: no Cartesian product or nested-loop join, no Python UDF, and
the day and cursor filters reach the Parquet scan."""

import contextlib
import io

import pytest

from lastleg.catalog import BATCH
from lastleg.plans import orders, reports

from .conftest import tables


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(BATCH))
def test_no_cartesian_product_or_python(spark, name):
    text = plan_text(BATCH[name](spark, tables("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text, bad


def test_day_filter_is_pushed_to_the_scan(spark):
    text = plan_text(orders.clean_orders(spark, tables("sf0.001")))
    assert "GreaterThanOrEqual(scheduled_time,2024-01-30T00:00)" in text
    assert "LessThan(scheduled_time,2024-01-31T00:00)" in text


def test_cursor_filter_is_pushed_to_the_scan(spark):
    text = plan_text(reports.incremental_scan(spark, tables("sf0.001")))
    assert "GreaterThan(last_updated,2024-01-30T17:55)" in text


def test_projection_is_pruned(spark):
    text = plan_text(reports.payment_mode_daily(spark, tables("sf0.001")))
    scan = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert scan and "locality" not in scan[0] and "fixes" not in scan[0]
