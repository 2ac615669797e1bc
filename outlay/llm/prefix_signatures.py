"""Token-combination prefix filtering (Wang et al., "Local similarity search for unstructured text", 2016).

When every set is sorted by ascending token frequency, two similar sets must share a token in their prefixes. Frequent
tokens are poor filters because many sets contain them, so they are indexed only in combinations: tokens are assigned
to frequency classes, class k is indexed by its k-token combinations, and the prefix is extended to compensate. To limit
the number of combinations, each class is hash-partitioned into groups and tokens are combined only within a group.

If a group has g tokens in the prefix, a candidate that shares none of its combinations is missing at least g - k + 1
of them. The prefix ends once the total exceeds what a similar set can be missing, so there are no false negatives.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np


@dataclass(frozen=True)
class PrefixScheme:
    """Prefix filter settings: a Jaccard threshold and the maximum token frequency per class (singles, pairs, ...)."""

    threshold: Fraction = Fraction(3, 4)
    class_limits: tuple[int, ...] = (32, 1024)

    def __post_init__(self) -> None:
        if not isinstance(self.threshold, Fraction) or not 0 < self.threshold <= 1:
            raise ValueError("the threshold is a Fraction above 0 and at most 1")

    def least_overlap(self, size: int) -> int:
        """Return the minimum number of tokens that a set of this size shares with any similar set."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def similarity(self, overlap: int, size: int, other_size: int) -> float | None:
        """Return the Jaccard similarity for the given overlap and set sizes, or None if it is below the threshold."""
        union_size = size + other_size - overlap
        return (
            overlap / union_size if overlap >= self.least_overlap(union_size) else None
        )

    def signatures(
        self, size: int, tokens: np.ndarray, frequencies: np.ndarray
    ) -> dict[int, int]:
        """Map each of a set's signatures to its maximum candidate size, given the set's shared tokens in order.

        That is the size of the largest set that can be similar if this is the first signature they have in common.
        Any two similar sets share a signature for which each is within the other's size limit.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        arities = np.searchsorted(self.class_limits, frequencies) + 1
        min_overlap = self.least_overlap(size)
        max_sizes = {}
        for group_count in self._group_counts(size):
            max_overlap = len(tokens)
            groups = defaultdict(list)
            for token, arity in zip(tokens.tolist(), arities.tolist(), strict=True):
                if max_overlap < min_overlap:
                    break
                max_size = max_overlap * (numerator + denominator) // numerator - size
                if arity == 1 or not group_count:
                    token_signatures = [token]
                else:
                    group = groups[arity, token % group_count]
                    token_signatures = [
                        reduce(xor, others, token)
                        for others in combinations(group, arity - 1)
                    ]
                    group.append(token)
                for signature in token_signatures:
                    max_sizes[signature] = max(max_size, max_sizes.get(signature, 0))
                max_overlap -= bool(token_signatures)
        return max_sizes

    def _group_counts(self, size: int) -> set[int]:
        """Return the number of groups per class for each possible size of the smaller set in a pair.

        Sizes are rounded down to a power of two. A group can hold k - 1 tokens without producing a signature, so the
        count is the largest that still guarantees similar sets a shared signature. Sets too small for even one group
        are indexed by single tokens.
        """
        slack_per_group = max(sum(range(len(self.class_limits) + 1)), 1)
        exponents = range(self.least_overlap(size).bit_length() - 1, size.bit_length())
        return {
            (self.least_overlap(2**exponent) - 1) // slack_per_group
            for exponent in exponents
        }
