"""Filter bounds for an exact Jaccard join. Integer arithmetic ensures that pairs exactly at the threshold match."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


class JaccardThreshold:
    """A minimum Jaccard similarity in the range (0, 1]."""

    def __init__(self, threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        self.shared, self.whole = (
            Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
        )

    def prefix_length(self, size: int) -> int:
        """Return the prefix length within which similar sets must share a token, under any global token order."""
        return size * (self.whole - self.shared) // self.whole + 1

    def prefix_lengths(self, size: Column) -> Column:
        """Compute :meth:`prefix_length` for a column of set sizes."""
        numerator = size.cast("long") * (self.whole - self.shared)
        return (F.call_function("div", numerator, F.lit(self.whole)) + 1).cast("int")

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether sets of these sizes meet the threshold when they share ``overlap`` tokens."""
        return (
            overlap.cast("long") * (self.whole + self.shared)
            >= (size.cast("long") + other_size) * self.shared
        )

    def sizes_allow(self, size: Column, other_size: Column) -> Column:
        """Apply the length filter: the overlap cannot exceed the size of the smaller set."""
        return self.reached(F.least(size, other_size), size, other_size)

    def positions_allow(
        self, size: Column, offset: Column, other_size: Column, other_offset: Column
    ) -> Column:
        """Apply the positional filter: sets whose first shared token is at these offsets have no overlap before it."""
        return self.reached(
            F.least(size - offset, other_size - other_offset), size, other_size
        )

    def distance_allows(
        self, distance: Column, size: Column, other_size: Column
    ) -> Column:
        """Check whether sets can meet the threshold given a symmetric difference of at least ``distance`` tokens."""
        total_size = size.cast("long") + other_size
        return distance.cast("long") * (self.whole + self.shared) <= total_size * (
            self.whole - self.shared
        )

    def holds(self, tokens: Column, other_tokens: Column) -> Column:
        """Check whether two arrays of distinct tokens meet the threshold."""
        return self.reached(
            F.size(F.array_intersect(tokens, other_tokens)),
            F.size(tokens),
            F.size(other_tokens),
        )
