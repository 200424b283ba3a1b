"""PartEnum signatures for Jaccard similarity joins (Arasu, Ganti and Kaushik, 2006).

Sets are assigned to size bands, within which a Jaccard threshold bounds the Hamming distance. The feature domain is
partitioned into groups of three parts. A set gets one signature per pair of parts in a group: a hash of its features
in those parts. Sets that differ in at most one part of some group therefore share a signature.

Slightly more groups are used than strictly required. Similar sets then share several signatures, so each set can
prune the signatures that cover the fewest features, which are the most likely to cause false positives.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from odograph.llm.arrays import mix_hash, section_sums

_PARTS_PER_GROUP = 3
_FIRST_BAND_MAX_SIZE = 8
_BAND_GROWTH = Fraction(3, 2)
_EXTRA_GROUP_RATIO = Fraction(1, 4)


class PartEnum:
    """Signature scheme in which two sets with Jaccard similarity of at least ``threshold`` always share a signature."""

    def __init__(self, threshold: Fraction) -> None:
        self.threshold = threshold
        self._known_plans: dict[int, list[tuple[int, int, int]]] = {}

    def signatures(self, features: np.ndarray) -> np.ndarray:
        """Compute the signatures of a non-empty set, given as sorted, uniformly distributed 64-bit hashes."""
        if len(features) not in self._known_plans:
            self._known_plans[len(features)] = list(self._plans(len(features)))
        return np.concatenate(
            [
                _compute_band_signatures(features, *plan)
                for plan in self._known_plans[len(features)]
            ]
        )

    def _plans(self, size: int) -> Iterator[tuple[int, int, int]]:
        """Yield (max size, group count, signature count) for a set's own band and those of possible larger matches."""
        distance_ratio = (1 - self.threshold) / (1 + self.threshold)
        max_match_size = math.floor(size / self.threshold)
        band_min, band_max = 1, _FIRST_BAND_MAX_SIZE
        while band_min <= max_match_size:
            if size <= band_max:
                min_groups = math.floor(distance_ratio * band_max) + 1
                num_groups = min_groups + math.ceil(_EXTRA_GROUP_RATIO * min_groups)
                max_distance = math.floor(
                    distance_ratio * (size + min(band_max, max_match_size))
                )
                # The first difference in a group changes two of its signatures, and a second can change the third.
                yield band_max, num_groups, max_distance + min(
                    max_distance, num_groups
                ) + 1
            band_min = band_max + 1
            band_max = math.ceil(band_max * _BAND_GROWTH)


def _compute_band_signatures(
    features: np.ndarray, band: int, num_groups: int, num_signatures: int
) -> np.ndarray:
    parts = np.arange(num_groups * _PARTS_PER_GROUP, dtype=np.uint64)
    bounds = np.append(
        np.searchsorted(features, parts * np.uint64(2**64 // len(parts))), len(features)
    )

    def leave_one_out_sums(values: np.ndarray) -> np.ndarray:
        by_group = values.reshape(num_groups, _PARTS_PER_GROUP)
        return (by_group.sum(axis=1, keepdims=True) - by_group).ravel()

    # Ranking is consistent across sets, so the top-ranked signature that two sets share is selected by both.
    selected = np.argsort(-leave_one_out_sums(np.diff(bounds)), kind="stable")[
        :num_signatures
    ]
    return leave_one_out_sums(section_sums(features, bounds))[selected] + mix_hash(
        band << 32 | selected
    )
