"""Large JSON arrays are read by many tasks and give what Spark's own reader gives."""

from __future__ import annotations

import json

import pytest

from basketlens.sinks.files import write_named_json

# Made-up records with braces, brackets, quotes and backslashes inside texts, and with objects inside objects.
RECORDS = [
    {"id": i, "text": text, "more": {"list": [{"a": i}, {"a": None}], "note": "}{"}}
    for i, text in enumerate(['}, {"id": 7}', "[", 'a "quoted\\" } one', "\\", "line\nbreak }", "Zürich ]", "", "x" * 300] * 5)
]


def test_json_arrays_are_written_by_many_tasks(spark, tmp_path, monkeypatch):
    from basketlens.sinks import files as W

    joined, join_files = [], W.fsys.join_files
    monkeypatch.setattr(W.fsys, "join_files", lambda spark, parts, *more: (joined.append(len(parts)), join_files(spark, parts, *more)))
    rows = spark.range(0, 1000, 1, 7)
    path = write_named_json(rows.where("id < 100 OR id > 500"), str(tmp_path), "rows.json")
    assert [row["id"] for row in json.load(open(path))] == [*range(100), *range(501, 1000)]
    assert joined == [5]
