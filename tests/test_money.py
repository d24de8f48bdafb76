"""Sums of money keep what whole cents cannot hold."""

from __future__ import annotations

import math

import pytest

from basketlens.functions.money import money_mean, money_sum


@pytest.mark.parametrize(
    ("amounts", "total"),
    [
        ([1e17, 5.0], 1e17),
        ([0.004, 0.004], 0.008),
        ([0.1, 0.2, None], 0.3),
        ([math.inf, 5.0], math.inf),
        ([None, None], None),
    ],
)
def test_sum_and_mean(spark, amounts, total):
    rows = spark.createDataFrame([(amount,) for amount in amounts], "amount double")
    got = rows.agg(money_sum("amount"), money_mean("amount")).first()
    count = sum(amount is not None for amount in amounts)
    assert tuple(got) == (total, total / count if count else None)


def test_nan_stays(spark):
    rows = spark.createDataFrame([(math.nan,), (5.0,)], "amount double")
    assert math.isnan(rows.agg(money_sum("amount")).first()[0])
