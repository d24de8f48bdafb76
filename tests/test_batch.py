"""The batch job end to end: CSV in, fixed layout out, rerun into the same folder."""

from __future__ import annotations

import os
from basketlens.plans.sales import recent_sales, sales_summary
from basketlens.sinks.files import write_named_csv

EXACT = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def test_shuffle_partitions_grow_with_input():
    from basketlens.plans.batch import SHUFFLE_PARTITION_BYTES, shuffle_partitions_for

    assert shuffle_partitions_for(10_000, cores=8) == 16
    assert shuffle_partitions_for(100 * 2**40, cores=8) == 100 * 2**40 // SHUFFLE_PARTITION_BYTES
    assert shuffle_partitions_for(SHUFFLE_PARTITION_BYTES * 40 + 1, cores=8) == 41


def test_total_bytes_reads_metadata(spark, tmp_path):
    from basketlens.filesystem import total_bytes

    (tmp_path / "a.csv").write_text("x" * 1000)
    (tmp_path / "sub").mkdir()
    (tmp_path / "sub" / "b.csv").write_text("y" * 24)
    assert total_bytes(spark, str(tmp_path)) == 1024
