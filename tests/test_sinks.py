"""Named, timestamped, partitioned and folder sinks, and the JSON export."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F
from basketlens.sinks import files as W


def _names(folder):
    return sorted(os.listdir(folder))


def test_partitioned_csv_one_named_file_per_directory(spark, scratch_dir):
    df = spark.range(0, 1000).select(
        (F.col("id") % 3).cast("int").alias("year"),
        (F.col("id") % 2).cast("int").alias("month"),
        F.col("id").alias("value"),
    ).repartition(7)
    out = os.path.join(scratch_dir, "parts")
    os.makedirs(os.path.join(out, "year=9", "month=9"))
    open(os.path.join(out, "year=9", "month=9", "keep.csv"), "w").write("x\n")
    W.write_partitioned_csv(df, out, ["year", "month"], "vals")
    W.write_partitioned_csv(df, out, ["year", "month"], "vals")
    assert sorted(n for n in os.listdir(out) if not n.startswith(".")) == ["year=0", "year=1", "year=2", "year=9"]
    assert os.listdir(os.path.join(out, "year=1", "month=0")) == ["vals_year_1_month_0.csv"]
    assert os.path.exists(os.path.join(out, "year=9", "month=9", "keep.csv"))
    back = (
        spark.read.options(header="true", basePath=out)
        .schema("value long, year int, month int")
        .csv([os.path.join(out, f"year={y}") for y in range(3)])
    )
    assert back.count() == 1000


def test_partitioned_csv_null_partition_uses_default_name(spark, scratch_dir):
    df = spark.createDataFrame([(None, 1), (2024, 2)], "year int, value int")
    W.write_partitioned_csv(df, scratch_dir, ["year"], "v")
    assert "year=__HIVE_DEFAULT_PARTITION__" in os.listdir(scratch_dir)


def test_named_files_ignore_the_session_limit_of_rows_per_file(spark, scratch_dir):
    rows = spark.range(9).selectExpr("id", "id % 1 AS part")
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "4")
    try:
        for _ in range(2):
            W.write_partitioned_csv(rows, scratch_dir, ["part"], "rows")
        path = W.write_named_csv(rows, scratch_dir + "/single", "rows.csv")
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert spark.read.option("header", "true").csv(scratch_dir + "/part=0").count() == 9
    assert spark.read.option("header", "true").csv(path).count() == 9


def test_named_text_files_are_written_by_many_tasks(spark, tmp_path, monkeypatch):
    """The one file has all rows, in order, though no task wrote more than its own part."""
    joined, join_files = [], W.fsys.join_files
    monkeypatch.setattr(W.fsys, "join_files", lambda spark, parts, target: (joined.append(len(parts)), join_files(spark, parts, target)))
    rows = spark.range(0, 1000, 1, 7)
    lines = open(W.write_named_csv(rows, str(tmp_path), "rows.csv")).read().splitlines()
    assert lines == ["id", *map(str, range(1000))]
    path = W.write_named_jsonl(rows, str(tmp_path), "rows.jsonl")
    assert [json.loads(line)["id"] for line in open(path)] == list(range(1000))
    assert joined == [8, 7]
    assert _names(tmp_path) == ["rows.csv", "rows.jsonl"]
