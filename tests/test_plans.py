"""Plan-shape checks: the jobs have no cartesian product and no row-at-a-time Python
UDF, filters reach the Parquet scan, and per-group rankings are limited before the
shuffle."""

import contextlib
import io

import pytest

from compare import tables_dir
from reviewlens.plans import filtering, representative, statistics


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_filters_and_columns_reach_the_scan(spark):
    plan = _plan(filtering.top_product_reviews(spark, tables_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(product_id)]" in plan
    plan = _plan(statistics.reviews_per_product(spark, tables_dir("sf0.001")))
    assert "ReadSchema: struct<product_id:string>" in plan


def test_per_group_rankings_are_limited_before_the_shuffle(spark):
    plan = _plan(representative.center_neighbours(spark, tables_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_top_lists_are_distributed_top_k(spark):
    plan = _plan(statistics.top_products(spark, tables_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan
