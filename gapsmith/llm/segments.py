"""Find all maximal-scoring segments of a sequence of scores in linear time (Ruzzo and Tompa, 1999)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class _Candidate(NamedTuple):
    start: int
    stop: int
    floor: float
    peak: float
    lower: int
    """Index of the nearest preceding candidate that starts at a lower prefix sum, or -1 if there is none."""


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return all maximal-scoring segments as `(start, stop, score)` tuples, ordered by position.

    These are the highest-scoring segment and, recursively, the highest-scoring segments to its left and right.
    Only segments with a positive score are returned, and none has a zero-sum prefix or suffix.
    """
    prefix_sums = np.concatenate(([0.0], np.cumsum(scores)))
    positive_idx = np.flatnonzero(scores > 0)
    candidates: list[_Candidate] = []
    for start, start_sum, end_sum in zip(
        positive_idx.tolist(),
        prefix_sums[positive_idx].tolist(),
        prefix_sums[positive_idx + 1].tolist(),
    ):
        stop, lower_idx = start + 1, len(candidates) - 1
        while True:
            while lower_idx >= 0 and candidates[lower_idx].floor >= start_sum:
                lower_idx = candidates[lower_idx].lower
            if lower_idx < 0 or candidates[lower_idx].peak >= end_sum:
                break
            merged = candidates[lower_idx]
            del candidates[lower_idx:]
            start = merged.start
            start_sum = merged.floor
            lower_idx = merged.lower
        candidates.append(_Candidate(start, stop, start_sum, end_sum, lower_idx))
    return [
        (segment.start, segment.stop, segment.peak - segment.floor)
        for segment in candidates
    ]
