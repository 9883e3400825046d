"""Links found inside a tile against a comparison of all its pairs."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from starmart.llm.jaccard_join import tile_links


def groups(ids, links):
    root = {i: i for i in ids}
    for a, b in links:
        old, new = root[a], root[b]
        root = {i: new if r == old else r for i, r in root.items()}
    return {frozenset(i for i in ids if root[i] == r) for r in root.values()}


@pytest.mark.parametrize("seed", range(5))
def test_links_connect_all_similar_sets_of_any_size(seed):
    rng = np.random.default_rng(seed)
    sets = []
    for size in (1, 1, 2, 5, 9, 10, 40, 75, 150, 151, 600, 3000):
        first = rng.integers(0, 1 << 63, size, np.uint64)
        for share in (0, 0.05, 0.1, 0.11, 0.12, 0.2, 0.5):
            changed = first.copy()
            n = round(size * share)
            changed[:n] = rng.integers(0, 1 << 63, n, np.uint64)
            sets.append(np.unique(changed[: size - n // 3]))
    ids = rng.permutation(len(sets)).tolist()
    similar = [
        (ids[a], ids[b])
        for a, b in combinations(range(len(sets)), 2)
        if 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b]))
    ]
    assert groups(ids, tile_links(ids, sets)) == groups(ids, similar)
