"""Reports and previews against column-by-column brute-force computations."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from basketlens.operators.ranking import preview_rows
from basketlens.sources.tables import load_retail_tables

NUMERIC = {"double", "float", "int", "bigint"}


def _brute_force_profile(df, name):
    col = df.select(name)
    dtype = dict(df.dtypes)[name]
    distinct = col.distinct().count()
    nulls = col.where(F.col(name).isNull()).count()
    if dtype not in NUMERIC:
        return distinct, nulls, None, None, None, None
    x = col.where(F.col(name).isNotNull()).select(F.col(name).cast("double").alias("x"))
    values = [r.x for r in x.collect()]
    if not values:
        return distinct, nulls, None, None, None, None
    nan = any(math.isnan(v) for v in values)
    finite = [v for v in values if not math.isnan(v)]
    lo = min(finite) if finite else float("nan")
    hi = float("nan") if nan else max(values)
    mean = float("nan") if nan else math.fsum(values) / len(values)
    if len(values) < 2:
        sd = None
    elif nan:
        sd = float("nan")
    else:
        sd = math.sqrt(math.fsum((v - mean) ** 2 for v in values) / (len(values) - 1))
    return distinct, nulls, lo, hi, mean, sd


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == pytest.approx(b, rel=1e-9, abs=1e-9)


def _check_report(report_row, df):
    assert report_row.total_rows == df.count()
    assert report_row.total_columns == len(df.columns)
    assert [p.column_name for p in report_row.column_profiles] == sorted(df.columns)
    for p in report_row.column_profiles:
        distinct, nulls, lo, hi, mean, sd = _brute_force_profile(df, p.column_name)
        assert (p.distinct_count, p.null_count) == (distinct, nulls), p.column_name
        assert p.data_type == dict(df.dtypes)[p.column_name]
        for got, want in ((p.min, lo), (p.max, hi), (p.avg, mean), (p.stddev, sd)):
            assert _close(got, want), (p.column_name, got, want)


def test_preview_is_a_sub_multiset_of_the_table(spark, odd_dir):
    items = load_retail_tables(spark, odd_dir).order_items
    sample = preview_rows(items, 20)
    assert sample.count() == 20
    assert sample.exceptAll(items).count() == 0
    small = items.limit(3)
    assert preview_rows(small, 20).count() == 3
