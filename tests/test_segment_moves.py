"""Segment moves from stored totals against two full rebuilds, and a batch delivered twice."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketlens.plans.segment_moves import SEGMENT_MOVES_SQL, segment_moves, store_totals
from basketlens.sources.tables import read_table
from duckdb_compare import assert_same, duck


def test_same_as_two_full_rebuilds(spark, odd_dir, scratch_dir):
    orders = read_table(spark, odd_dir, "shop_orders")
    new = F.coalesce(F.col("order_date") >= F.lit("2024-12-01T00:00:00Z").cast("timestamp"), F.lit(False))
    store_totals(orders.where(~new), scratch_dir, "2024-12-01")
    for _ in range(2):
        store_totals(orders.where(new), scratch_dir, "2025-01-01", "2024-12-01")
        moves = segment_moves(read_table(spark, odd_dir, "customers"), scratch_dir, "2024-12-01", "2025-01-01")
        assert_same(moves, duck(odd_dir), SEGMENT_MOVES_SQL)


def test_a_run_cannot_add_to_itself(spark, odd_dir, scratch_dir):
    with pytest.raises(ValueError):
        store_totals(read_table(spark, odd_dir, "shop_orders"), scratch_dir, "2025-01-01", "2025-01-01")
