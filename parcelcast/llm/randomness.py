"""Statistical randomness tests that distinguish generated keys from words, names and paths.

Each test measures how far a token deviates from a uniform distribution over its encoding's alphabet. For a key the total
deviation stays near its degrees of freedom at any length, while for ordinary text it grows with every character.
"""

import math
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np

from parcelcast.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# The alphabets of common encodings, smallest first.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper base36": digits + ascii_uppercase,
    "base62": digits + ascii_letters,
    "base64": digits + ascii_letters + "+/",
    "base64url": digits + ascii_letters + "-_",
    "mixed": digits + ascii_letters + "+/-_",
}

# Short tokens have too few characters for one chi-squared bin per symbol, so symbols are also pooled: digits, the ten
# most common letters of European languages in each case, the remaining letters in each case, and punctuation.
_POOLS = (digits, "etaoinsrhl", "ETAOINSRHL", ascii_lowercase, ascii_uppercase, "+/-_")
_POOL_OF = {
    name: np.array(
        [
            next(i for i, pool in enumerate(_POOLS) if symbol in pool)
            for symbol in alphabet
        ]
    )
    for name, alphabet in ENCODINGS.items()
}

# The per-character deviation that even varied identifiers reach.
_TEXT_DEVIATION = 0.9


class RandomnessScores(NamedTuple):
    """A token's test results: ``uniformity`` is chi-squared with ``degrees`` of freedom, the others are z-scores."""

    encoding: str
    length: int
    uniformity: float
    degrees: float
    runs: float
    serial_correlation: float

    @property
    def p_ordinary(self) -> float:
        """The probability that ordinary text of this length looks at least this random.

        Uses a normal approximation to the square root of a non-central chi-squared variable.
        """
        deviation = self.uniformity + self.runs**2 + self.serial_correlation**2
        expected = self.degrees + 2 + _TEXT_DEVIATION * self.length
        return (
            math.erfc((math.sqrt(expected) - math.sqrt(deviation)) / math.sqrt(2)) / 2
        )


def run_randomness_tests(token: str) -> RandomnessScores:
    """Test a token of two or more characters against the smallest encoding alphabet that contains them all."""
    symbols = set(token)
    encoding, alphabet = next(
        (name, alphabet)
        for name, alphabet in ENCODINGS.items()
        if symbols.issubset(alphabet)
    )
    n, size = len(token), len(alphabet)
    values = np.frombuffer(
        token.encode().translate(
            bytes.maketrans(alphabet.encode(), bytes(range(size)))
        ),
        np.uint8,
    )

    counts = np.bincount(values, minlength=size)
    pool_sizes = np.bincount(_POOL_OF[encoding])
    pool_counts = np.bincount(_POOL_OF[encoding], counts)[pool_sizes > 0]
    pool_chi2 = _chi_squared(pool_counts, n * pool_sizes[pool_sizes > 0] / size)
    # Wilson-Hilferty z-score of the per-symbol test. Only positive scores count, which adds half a degree of freedom.
    variance = 2 / (9 * (size - 1))
    symbol_z = (
        (_chi_squared(counts, n / size) / (size - 1)) ** (1 / 3) - 1 + variance
    ) / math.sqrt(variance)

    is_high = values >= size / 2
    runs_z = (2 * np.count_nonzero(is_high[1:] != is_high[:-1]) - (n - 1)) / math.sqrt(
        n - 1
    )
    centred = values - values.mean()
    sum_of_squares = centred @ centred
    correlation = centred[1:] @ centred[:-1] / sum_of_squares if sum_of_squares else 1.0
    serial_z = math.atanh(np.clip(correlation + 1 / n, -0.999, 0.999)) * math.sqrt(n)
    return RandomnessScores(
        encoding,
        n,
        pool_chi2 + max(symbol_z, 0) ** 2,
        len(pool_counts) - 0.5,
        runs_z,
        serial_z,
    )


def _chi_squared(observed: np.ndarray, expected: np.ndarray | float) -> float:
    return float(((observed - expected) ** 2 / expected).sum())
