"""Sessions and funnel against their reference SQL, on stored events and on awkward ones made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from basketlens.plans import visits
from duckdb_compare import assert_same, duck

CASES = [
    (visits.user_sessions_job, visits.USER_SESSIONS_SQL),
    (visits.purchase_funnel_job, visits.PURCHASE_FUNNEL_SQL),
]


@pytest.fixture(scope="module")
def awkward_folder(spark, tmp_path_factory):
    """Repeated and simultaneous events, pauses of exactly half an hour, steps exactly a week apart, one busy user."""
    random.seed(3)
    start = dt.datetime(2024, 2, 27, 23, 10)
    steps = [0, 1, 60, 1799, 1800, 1801, 3600, 86_400, 7 * 86_400]
    kinds = ["view", "click", "purchase", "Purchase", "other", None]
    rows = []
    for user, count in [(1, 4000), *((user, 12) for user in range(2, 150))]:
        time = start
        for _ in range(count):
            time += dt.timedelta(seconds=random.choice(steps[:6] if user == 1 else steps), microseconds=random.choice([0, 0, 1]))
            rows.append((len(rows) // 2 if random.random() < 0.1 else len(rows), time, user, random.choice(kinds)))
    rows += rows[:200] + [(9_000_001, None, 3, "view"), (9_000_002, start, None, "view")]
    random.shuffle(rows)
    folder = str(tmp_path_factory.mktemp("events"))
    schema = "event_id long, ts timestamp_ntz, user_id long, event_type string"
    spark.createDataFrame(rows, schema).repartition(5).write.parquet(os.path.join(folder, "events.parquet"))
    return folder


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_awkward_events(spark, awkward_folder, job, sql):
    assert_same(job(spark, awkward_folder), duck(awkward_folder), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_stored_events(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)


@pytest.mark.parametrize("plan", [visits.user_sessions, visits.purchase_funnel])
def test_no_events(spark, plan):
    assert plan(spark.createDataFrame([], "event_id long, ts timestamp, user_id long, event_type string")).count() == 0
