"""Tests for secret detection patterns and randomness statistics. All keys and passwords are synthetic."""

import math
import random

import pytest

from parcelcast.llm.randomness import ENCODINGS, run_randomness_tests

WORDS = """account buffer cache client column config connection context default element factory format handler index
    layout manager message network object parser query reader request result server session stream table update value
    window writer""".split()


def make_identifier(rng):
    words = rng.sample(WORDS, rng.randint(4, 7))
    return rng.choice(
        [
            "".join(words),
            "_".join(words),
            "/".join(words),
            "".join(map(str.title, words)),
        ]
    )


@pytest.mark.parametrize(
    "token, statistic",
    [
        ("AB" * 3 + "A" * 26, "uniformity"),
        (ENCODINGS["base62"], "serial_correlation"),
        ("0Z1Y2X3W4V5U6T7S8R9Q", "runs"),
    ],
)
def test_each_statistic_detects_its_non_random_pattern(token, statistic):
    result = run_randomness_tests(token)
    assert abs(getattr(result, statistic)) > 4 and result.p_ordinary > 0.5
