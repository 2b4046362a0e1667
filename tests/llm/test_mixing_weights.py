"""The mixing exponent against a plain search, on made-up sources."""

from __future__ import annotations

import math

import pytest

from encore.llm.source_mixing import mixing_exponent


def _fits(shares, a, evenness, most_repeats):
    weights = [s ** a for s in shares]
    parts = [w / sum(weights) for w in weights]
    entropy = -sum(p * math.log(p) for p in parts) / math.log(len(parts))
    return entropy <= evenness and (max(shares) / min(shares)) ** (1 - a) <= most_repeats


@pytest.mark.parametrize("sizes,evenness,most_repeats", [
    ([700, 200, 60, 30, 10], 0.9, 50.0), ([700, 200, 60, 30, 10], 1.0, 2.0), ([5, 4, 3], 0.99, 1.5), ([10**9, 1], 0.5, 1e6)])
def test_exponent_is_the_smallest_that_keeps_both_limits(spark, sizes, evenness, most_repeats):
    shares = [n / sum(sizes) for n in sizes]
    got = mixing_exponent(spark.createDataFrame([(s,) for s in shares], "share double"), evenness, most_repeats)
    plain = next((k / 20000 for k in range(20001) if _fits(shares, k / 20000, evenness, most_repeats)), 1.0)
    assert got == pytest.approx(plain, abs=1e-4)


def test_equal_or_single_sources_stay_as_they_are(spark):
    for shares in ([1.0], [0.5, 0.5]):
        assert mixing_exponent(spark.createDataFrame([(s,) for s in shares], "share double"), 0.5, 1.0) == 1.0
