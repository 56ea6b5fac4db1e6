"""Sketches of shingle sets never rule out a similar pair."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from vitrine.llm.setjoin import bits_apart, close_in_lists, short_sketch, sketch_of


def test_no_similar_pair_of_a_list_is_ruled_out():
    rng = np.random.default_rng(3)
    sets = []
    for size in (40, 150, 700):
        base = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        for _ in range(25):
            own = base.copy()
            changed = rng.choice(size, rng.integers(0, size // 6), replace=False)
            own[changed] = rng.integers(0, 1 << 63, len(changed), dtype=np.uint64)
            sets.append(np.unique(own))
    sketches = [sketch_of(s).tobytes() for s in sets]
    n = len(sets)
    rows = pa.table({"signature": pa.array([1] * n + [2] * n), "i": pa.array([0] * 2 * n), "j": pa.array([0] * 2 * n),
                     "own": pa.array([0] * 2 * n), "group": pa.array(list(range(n)) * 2), "size": pa.array([len(s) for s in sets] * 2),
                     "short": pa.array(sketches * 2, pa.binary())})
    x, y = close_in_lists(rows, 85)
    found = set(zip(x.tolist(), y.tolist()))
    similar, possible = set(), set()
    for a in range(n):
        for b in range(a + 1, n):
            common = len(np.intersect1d(sets[a], sets[b]))
            differ = len(sets[a]) + len(sets[b]) - 2 * common
            assert bits_apart(sketches[a], sketches[b]) <= differ
            for pairs, fit in ((similar, 100 * common >= 85 * (common + differ)),
                               (possible, 185 * bits_apart(sketches[a], sketches[b]) <= 15 * (len(sets[a]) + len(sets[b])))):
                if fit:
                    pairs |= {(a, b), (a + n, b + n)}
    assert similar and similar <= found <= possible


def test_long_texts_that_only_share_a_passage_are_ruled_out():
    rng = np.random.default_rng(5)
    passage, sizes = rng.integers(0, 1 << 63, 50, dtype=np.uint64), [9_000, 10_000, 20_000, 20_000]
    sets = [np.unique(np.concatenate([passage, rng.integers(0, 1 << 63, size, dtype=np.uint64)])) for size in sizes]
    n = len(sets)
    rows = pa.table({"signature": pa.array([1] * n), "i": pa.array([0] * n), "j": pa.array([0] * n), "own": pa.array([0] * n),
                     "group": pa.array(list(range(n))), "size": pa.array([len(s) for s in sets]),
                     "short": pa.array([short_sketch(sketch_of(s)).tobytes() for s in sets], pa.binary())})
    x, _ = close_in_lists(rows, 80)
    assert not len(x)
