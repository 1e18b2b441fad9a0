"""Exact medians computed with range bucketing match ``statistics.median``."""

import random
import statistics

import pytest

from keelson.operators.medians import exact_medians
from tests.support import make_df, collect_sorted


@pytest.mark.concurrent
@pytest.mark.parametrize("width", [1, 7, 1000])
def test_median_of_weighted_values(spark, width):
    randint = random.Random(8).randint
    rows = [(randint(0, 59), randint(-30, 30), randint(1, 3)) for _ in range(300)]
    values_df = make_df(
        spark, [*rows, (0, None, 9), (99, None, 1)], "key int, value long, times long"
    )

    actual = collect_sorted(exact_medians(values_df, ["key"], "value", "times", width))

    assert actual == [
        (
            key,
            statistics.median(
                v for k, v, weight in rows if k == key for _ in range(weight)
            ),
        )
        for key in sorted({row[0] for row in rows})
    ]
