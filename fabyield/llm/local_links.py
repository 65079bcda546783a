"""Joining linked items inside one block of an index, so that a block of n items reports at most n - 1 links."""

from __future__ import annotations

import numpy as np


def join_groups(group: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge, in place, the groups of the items at ``left`` and ``right``.

    ``group`` holds for each item the smallest index in its group, at first its
    own. Hooks each larger root below the smallest one it is linked to, then
    flattens, until no pair lies in two groups.
    """
    while True:
        a, b = group[left], group[right]
        apart = a != b
        if not apart.any():
            return
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(group, above := group[group]):
            group[:] = above
