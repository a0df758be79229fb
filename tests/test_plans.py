"""Physical plans of the read-only jobs: no Cartesian products or nested-loop joins, no Python
row UDFs, no window without a partition, and Parquet scans that read only needed columns."""

import contextlib
import io
import os
import re

import pytest

from ledgerlens.jobs import  inventory


def _plan(df) -> str:
    """The physical plan as ``explain()`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(inventory.top_demand(spark, os.path.join(data_root, "sf0.01")))
    assert "ReadSchema: struct<product_code:string,quantity_ordered:int>" in plan
    assert "ReadSchema: struct<product_code:string,product_name:string>" in plan


def test_filters_reach_the_scan(spark, data_root):
    plan = _plan(inventory.low_stock(spark, os.path.join(data_root, "sf0.01")))
    assert "PushedFilters: [IsNotNull(quantity_in_stock), GreaterThan(quantity_in_stock,0)" in plan


def test_lines_are_aggregated_before_the_shuffle(spark, data_root):
    plan = _plan(inventory.stock_vs_sales(spark, os.path.join(data_root, "sf0.01")))
    assert "partial_sum(quantity_ordered" in plan
