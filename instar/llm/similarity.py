"""A Jaccard threshold stored as an integer ratio to avoid rounding errors for pairs exactly at the threshold."""

from fractions import Fraction
from typing import NamedTuple


class Threshold(NamedTuple):
    """A minimum Jaccard similarity of `shared` / `among`. Comparisons accept arrays or Spark columns."""

    shared: int
    among: int

    @staticmethod
    def of(similarity: float) -> "Threshold":
        if not 0 < similarity <= 1:
            raise ValueError("a similarity threshold must be above 0 and at most 1")
        return Threshold(
            *Fraction(similarity).limit_denominator(10_000).as_integer_ratio()
        )

    def is_met(self, overlap, size, other_size):
        """Return whether two sets of the given sizes with `overlap` common elements meet the threshold."""
        return overlap * (self.among + self.shared) >= (size + other_size) * self.shared
